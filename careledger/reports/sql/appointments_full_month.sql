-- As of 2024-10-15. The ratio is rounded in whole numbers, so that an exact half goes away from zero.
WITH held AS (
    SELECT
        t.nr AS id,
        if(t.datum >= 70000, DATE '1801-01-01' + t.datum, NULL) AS day
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr
    WHERE t.ausgefallen = 0
),
months AS (
    SELECT
        count(id) FILTER (day BETWEEN '2024-08-01' AND '2024-08-31') AS august,
        count(id) FILTER (day BETWEEN '2024-07-01' AND '2024-07-31') AS july
    FROM held
)
SELECT
    august AS number_of_appointments_current_month,
    sign(august) * sign(july) * ((abs(august) * 200 + abs(july)) // nullif(2 * abs(july), 0)) / 100 - 1
        AS compared_to_previous_month
FROM months
