WITH visits AS (
    SELECT * FROM termin WHERE ausgefallen = 0 AND datum >= 70000
),
days AS (
    SELECT DISTINCT mit_kurzname, datum FROM visits WHERE mit_kurzname <> ''
)
SELECT
    d.mit_kurzname AS employee_short,
    DATE '1801-01-01' + d.datum AS work_date,
    count(*) FILTER (v.datum = d.datum) AS visits,
    count(*) AS visits_28d,
    count(DISTINCT nullif(v.rez_nr, 0)) AS receipts_28d
FROM days d JOIN visits v ON v.mit_kurzname = d.mit_kurzname AND v.datum BETWEEN d.datum - 27 AND d.datum
GROUP BY d.mit_kurzname, d.datum
