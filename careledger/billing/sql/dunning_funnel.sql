WITH bills AS (
    SELECT *, list_distinct([nullif(mahndatum_1, 0), nullif(mahndatum_2, 0), nullif(mahndatum_3, 0)]) AS reminders
    FROM rechnung
    WHERE coalesce(stornonummer, '') = ''
)
SELECT
    date_trunc('month', DATE '1801-01-01' + datum)::DATE AS invoice_month,
    art AS invoice_recipient_type,
    count(*) AS invoices,
    count(*) FILTER (len(reminders) >= 1) AS reminded_once,
    count(*) FILTER (len(reminders) >= 2) AS reminded_twice,
    count(*) FILTER (len(reminders) >= 3) AS reminded_thrice,
    count(*) FILTER (eingangsdatum <> 0 AND eingangsdatum >= list_min(reminders)) AS paid_after_reminder
FROM bills
GROUP BY ALL
