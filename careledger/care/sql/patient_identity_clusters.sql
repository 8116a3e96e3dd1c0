WITH RECURSIVE marks AS (
    SELECT nr, ['address', pat_adr_nr::VARCHAR] AS mark FROM rezept WHERE pat_adr_nr <> 0
    UNION
    SELECT nr, ['number', pat_versichertennummer] FROM rezept WHERE pat_versichertennummer <> ''
    UNION
    SELECT nr, ['name', pat_name, pat_geburtsdatum::VARCHAR] FROM rezept WHERE pat_name <> '' AND pat_geburtsdatum <> 0
),
stars AS (
    SELECT DISTINCT nr, min(nr) OVER (PARTITION BY mark) AS hub FROM marks WHERE nr IS NOT NULL
),
links (a, b) AS (
    SELECT nr, hub FROM stars UNION SELECT hub, nr FROM stars
),
reached AS (
    SELECT nr, nr AS origin FROM rezept WHERE nr IS NOT NULL AND nr NOT IN (SELECT nr FROM stars WHERE hub < nr)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = nr AND b > origin
)
SELECT nr AS receipt_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS person_receipts
FROM reached
GROUP BY nr
