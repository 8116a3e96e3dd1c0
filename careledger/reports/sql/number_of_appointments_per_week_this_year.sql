WITH held AS (
    SELECT
        t.nr AS id,
        if(t.datum >= 70000, DATE '1801-01-01' + t.datum, NULL) AS day,
        nullif(t.mit_kurzname, '') AS employee
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr
    WHERE t.ausgefallen = 0
)
SELECT
    employee AS appointment_employee_short,
    weekofyear(day)::INT AS iso_week,
    count(id) AS number_of_appointments_per_week
FROM held
WHERE day >= '2024-01-01'
GROUP BY ALL
