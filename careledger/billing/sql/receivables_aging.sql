-- Day 81737 is 2024-10-15.
WITH live AS (
    SELECT * FROM rechnung i
    WHERE coalesce(stornonummer, '') = ''
        AND NOT EXISTS (FROM rechnung c WHERE c.stornonummer <> '' AND c.stornonummer = i.nummer)
),
unpaid AS (
    SELECT
        emp_nr,
        81737 - nullif(faelligkeitsdatum, 0) AS overdue,
        coalesce(betrag, 0)::DECIMAL(18, 4) - coalesce(teilzahlung, 0)::DECIMAL(18, 4)
            - coalesce(kuerzung, 0)::DECIMAL(18, 4) - coalesce(abschreibung, 0)::DECIMAL(18, 4) AS rest
    FROM live
    WHERE coalesce(eingangsdatum, 0) = 0
)
SELECT
    emp_nr AS recipient_id,
    CASE WHEN overdue IS NULL THEN 'no_due_date' WHEN overdue > 90 THEN 'over_90' WHEN overdue > 60 THEN '61-90'
        WHEN overdue > 30 THEN '31-60' WHEN overdue > 0 THEN '1-30' ELSE 'not_due' END AS bucket,
    count(*) AS invoices,
    sum(rest)::DECIMAL(20, 4) AS open_amount,
    max(overdue) AS max_days_overdue
FROM unpaid
WHERE rest > 0
GROUP BY ALL
