-- The ratio is rounded in whole numbers, so that an exact half goes away from zero.
WITH courses AS (
    SELECT
        r.nr, t.mit_kurzname, r.soll, r.termine,
        count(*) FILTER (t.datum >= 70000) AS visits,
        min(t.datum) FILTER (t.datum >= 70000) AS first_day,
        max(t.datum) FILTER (t.datum >= 70000) AS last_day
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr
    WHERE t.ausgefallen = 0 AND t.mit_kurzname <> ''
    GROUP BY ALL
),
pooled AS (
    SELECT mit_kurzname, sum(last_day - first_day) AS span, sum(visits - 1) AS gaps FROM courses GROUP BY ALL
)
SELECT
    mit_kurzname AS appointment_employee_short,
    (sign(span) * sign(gaps) * ((abs(span) * 20000 + abs(gaps)) // nullif(2 * abs(gaps), 0)) / 10000)
        ::DECIMAL(12, 4) AS average_days_between_appointments
FROM pooled
ORDER BY 2 DESC NULLS LAST
