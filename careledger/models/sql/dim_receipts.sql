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
    nr AS receipt_id,
    mit_kurzname AS appointment_employee_short,
    soll AS number_of_treatments,
    termine AS number_of_appointments,
    visits AS appointment_count,
    DATE '1801-01-01' + first_day AS first_appointment_date,
    DATE '1801-01-01' + last_day AS last_appointment_date,
    last_day - first_day AS days_between_first_and_last_appointment,
    (((last_day - first_day)::BIGINT * 20000 + visits) // nullif(2 * visits, 0) / 10000)::DECIMAL(12, 4)
        AS average_days_between_appointments
FROM courses
