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
    id,
    DATE '1801-01-01' + one AS mahndatum_1,
    DATE '1801-01-01' + two AS mahndatum_2,
    DATE '1801-01-01' + three AS mahndatum_3
FROM repaired
