WITH visits AS (
    SELECT * FROM termin WHERE ausgefallen = 0 AND datum >= 70000
),
days AS (
    SELECT rez_nr, datum, count(nullif(azhunterbrechung, '')) > 0 AS has_code
    FROM visits
    WHERE rez_nr <> 0
    GROUP BY rez_nr, datum
)
SELECT
    rez_nr AS receipt_id,
    DATE '1801-01-01' + datum AS visit_date,
    DATE '1801-01-01' + lead(datum) OVER course AS next_visit_date,
    lead(datum) OVER course - datum AS gap_days,
    lead(has_code) OVER course AS excused
FROM days
WINDOW course AS (PARTITION BY rez_nr ORDER BY datum)
QUALIFY gap_days > 14
