-- As of 2024-10-15, which is day 81737.
WITH deadlines AS (
    SELECT nr, max(ablaufdatum) AS deadline
    FROM rezept
    WHERE art = 'K' AND ablaufdatum >= 70000 AND nr <> 0
    GROUP BY nr
),
courses AS (
    SELECT d.nr, deadline, min(t.datum) AS first_day, coalesce(sum(t.brutto::DECIMAL(10, 4)), 0) AS value
    FROM deadlines d LEFT JOIN termin t ON t.rez_nr = d.nr AND t.ausgefallen = 0 AND t.datum >= 70000
    GROUP BY ALL
)
SELECT
    nr AS receipt_id,
    DATE '1801-01-01' + deadline AS start_by,
    DATE '1801-01-01' + first_day AS first_visit_date,
    coalesce(first_day, 81737) - deadline AS days_late,
    CASE WHEN first_day IS NULL THEN 'not_started' WHEN first_day > 81737 THEN 'booked_late' ELSE 'started_late' END
        AS status,
    value::DECIMAL(20, 4) AS value_at_risk
FROM courses
WHERE days_late > 0
