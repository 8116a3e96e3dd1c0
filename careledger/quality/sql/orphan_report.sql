WITH links (link) AS (
    VALUES
        ('termin.rez_nr'),
        ('rechnung.rez_nr'),
        ('rechnzeile.rez_nr'),
        ('rezept.rec_nummer'),
        ('rechnzeile.rec_nummer'),
        ('termin.mit_kurzname'),
        ('rezept.mit_kurzname')
),
referring (link, value, found) AS (
    SELECT 'termin.rez_nr', nullif(rez_nr, 0)::VARCHAR, rez_nr IN (SELECT nr FROM rezept) FROM termin
    UNION ALL
    SELECT 'rechnung.rez_nr', nullif(rez_nr, 0)::VARCHAR, rez_nr IN (SELECT nr FROM rezept) FROM rechnung
    UNION ALL
    SELECT 'rechnzeile.rez_nr', nullif(rez_nr, 0)::VARCHAR, rez_nr IN (SELECT nr FROM rezept) FROM rechnzeile
    UNION ALL
    SELECT 'rezept.rec_nummer', nullif(rec_nummer, ''), rec_nummer IN (SELECT nummer FROM rechnung) FROM rezept
    UNION ALL
    SELECT 'rechnzeile.rec_nummer', nullif(rec_nummer, ''), rec_nummer IN (SELECT nummer FROM rechnung) FROM rechnzeile
    UNION ALL
    SELECT 'termin.mit_kurzname', nullif(mit_kurzname, ''), mit_kurzname IN (SELECT kurzname FROM mitarbeiter) FROM termin
    UNION ALL
    SELECT 'rezept.mit_kurzname', nullif(mit_kurzname, ''), mit_kurzname IN (SELECT kurzname FROM mitarbeiter) FROM rezept
)
SELECT
    link,
    count(referring.link) FILTER (value IS NULL) AS unset_rows,
    count(value) FILTER (found) AS matched_rows,
    count(value) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (found IS NOT TRUE) AS orphan_values
FROM links LEFT JOIN referring USING (link)
GROUP BY link
