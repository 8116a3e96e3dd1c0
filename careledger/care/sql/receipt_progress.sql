WITH visits AS (
    SELECT * FROM termin WHERE ausgefallen = 0 AND datum >= 70000
),
prescribed AS (
    SELECT nr AS rez_nr, max(soll) AS soll FROM rezept GROUP BY nr
)
SELECT
    rez_nr AS receipt_id,
    count(*) OVER so_far AS visit_number,
    nr AS appointment_id,
    DATE '1801-01-01' + datum AS appointment_date,
    (sum(coalesce(brutto, 0)::DECIMAL(18, 4)) OVER so_far)::DECIMAL(20, 4) AS running_value,
    (soll > 0 AND visit_number > soll) IS TRUE AS beyond_prescribed
FROM visits JOIN prescribed USING (rez_nr)
WINDOW so_far AS (PARTITION BY rez_nr ORDER BY datum, nr NULLS FIRST, brutto NULLS FIRST ROWS UNBOUNDED PRECEDING)
