WITH owed AS (
    SELECT
        *,
        coalesce(zuzahlung, 0)::DECIMAL(18, 4) + coalesce(pauschale, 0)::DECIMAL(18, 4)
            - coalesce(zuz_betrag, 0)::DECIMAL(18, 4) AS debt
    FROM rezept
)
SELECT
    pat_adr_nr AS patient_id,
    count(*) AS receipts,
    sum(debt)::DECIMAL(20, 4) AS open_amount,
    DATE '1801-01-01' + min(datum) FILTER (datum >= 70000) AS oldest_receipt_date,
    max(zuz_mahnung) AS reminders
FROM owed
WHERE art = 'K' AND debt > 0
GROUP BY pat_adr_nr
