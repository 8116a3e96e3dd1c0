WITH courses AS (
    SELECT
        r.nr, t.mit_kurzname, r.soll, r.termine,
        count(*) FILTER (t.datum >= 70000) AS visits,
        min(t.datum) FILTER (t.datum >= 70000) AS first_day,
        max(t.datum) FILTER (t.datum >= 70000) AS last_day
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr
    WHERE t.ausgefallen = 0 AND t.mit_kurzname <> ''
    GROUP BY ALL
)
SELECT
    'fct_receipts_to_appointments' AS mart,
    23 AS column_count,
    count(*) AS row_count,
    count(DISTINCT r.nr) AS receipts,
    count(DISTINCT nullif(t.mit_kurzname, '')) AS employees,
    DATE '1801-01-01' + max(t.datum) FILTER (t.datum >= 70000) AS latest_date
FROM rezept r LEFT JOIN termin t ON t.rez_nr = r.nr
UNION ALL
SELECT 'dim_receipts', 9, count(*), count(DISTINCT nr), count(DISTINCT mit_kurzname), DATE '1801-01-01' + max(last_day)
FROM courses
