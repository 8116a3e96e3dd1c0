WITH held AS (
    SELECT
        t.nr AS id,
        if(t.datum >= 70000, DATE '1801-01-01' + t.datum, NULL) AS day,
        nullif(t.mit_kurzname, '') AS employee
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr
    WHERE t.ausgefallen = 0
)
SELECT
    date_trunc('month', day)::DATE AS appointment_month,
    employee AS appointment_employee_short,
    count(id) AS number_of_appointments
FROM held
GROUP BY ALL
