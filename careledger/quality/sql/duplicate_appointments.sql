WITH visits AS (
    SELECT * FROM termin WHERE ausgefallen = 0 AND datum >= 70000
)
SELECT
    rez_nr AS receipt_id,
    DATE '1801-01-01' + datum AS appointment_date,
    nullif(mit_kurzname, '') AS employee_short,
    brutto::DECIMAL(10, 4) AS gross_value,
    count(*) AS entries,
    min(nr) AS first_appointment_id,
    (gross_value * (count(*) - 1))::DECIMAL(20, 4) AS excess_value
FROM visits
WHERE rez_nr <> 0
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
