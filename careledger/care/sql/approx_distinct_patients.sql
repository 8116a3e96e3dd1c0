-- The true counts. The query's estimates equal them up to 16,384 patients in a group.
WITH treated AS (
    SELECT
        r.pat_adr_nr,
        DATE '1801-01-01' + t.datum AS day,
        CASE r.art WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END AS payer
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr
    WHERE t.ausgefallen = 0 AND t.datum >= 70000 AND r.pat_adr_nr <> 0
),
by_period AS (
    SELECT *, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period FROM treated
)
SELECT period, payer, count(DISTINCT pat_adr_nr) AS patients_estimate FROM by_period GROUP BY ALL
