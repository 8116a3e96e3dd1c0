WITH repaired AS (
    SELECT
        *,
        CASE WHEN mahndatum_1 <> 0 THEN mahndatum_1 WHEN mahndatum_2 <> 0 THEN mahndatum_2
            WHEN mahndatum_3 <> 0 THEN mahndatum_3 END AS one,
        nullif(CASE WHEN mahndatum_2 <> 0 THEN mahndatum_2 WHEN mahndatum_3 <> 0 THEN mahndatum_3 END, one) AS two,
        nullif(CASE WHEN mahndatum_3 <> 0 THEN mahndatum_3 END, two) AS three
    FROM rechnung
)
SELECT
    concat(if(mahndatum_1 <> 0, 1, 0), if(mahndatum_2 <> 0, 1, 0), if(mahndatum_3 <> 0, 1, 0)) AS raw_pattern,
    concat(if(one IS NULL, 0, 1), if(two IS NULL, 0, 1), if(three IS NULL, 0, 1)) AS repaired_pattern,
    count(*) AS invoices,
    count(*) FILTER (one = three) AS doubled
FROM repaired
GROUP BY ALL
