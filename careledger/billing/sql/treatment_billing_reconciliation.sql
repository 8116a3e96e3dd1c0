WITH recorded AS (
    SELECT nr AS receipt_id, max(termine) AS n, max(brutto::DECIMAL(10, 4)) AS value FROM rezept GROUP BY nr
),
calendar AS (
    SELECT
        rez_nr AS receipt_id,
        count(*) FILTER (ausgefallen = 0) AS n,
        sum(brutto::DECIMAL(10, 4)) FILTER (ausgefallen = 0) AS value
    FROM termin
    GROUP BY rez_nr
),
billed AS (
    SELECT rez_nr AS receipt_id, sum(brutto::DECIMAL(10, 4)) AS value FROM rechnzeile GROUP BY rez_nr
)
SELECT
    receipt_id,
    recorded.n AS recorded_appointments,
    recorded.value AS recorded_value,
    coalesce(calendar.n, 0) AS calendar_appointments,
    coalesce(calendar.value, 0)::DECIMAL(20, 4) AS calendar_value,
    coalesce(billed.value, 0)::DECIMAL(20, 4) AS billed_value,
    (calendar_value - billed_value)::DECIMAL(20, 4) AS unbilled_value
FROM recorded FULL JOIN calendar USING (receipt_id) FULL JOIN billed USING (receipt_id)
WHERE receipt_id <> 0
