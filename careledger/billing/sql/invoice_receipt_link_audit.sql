WITH billed AS (
    SELECT rec_nummer AS nummer, list(DISTINCT rez_nr) AS receipts
    FROM rechnzeile
    WHERE rez_nr <> 0 AND rec_nummer <> ''
    GROUP BY rec_nummer
)
SELECT
    art AS invoice_recipient_type,
    CASE WHEN coalesce(rez_nr, 0) = 0 THEN 'unset' WHEN receipts IS NULL THEN 'no_lines'
        WHEN receipts = [rez_nr] THEN 'only' WHEN list_contains(receipts, rez_nr) THEN 'among'
        ELSE 'wrong' END AS verdict,
    count(*) AS invoices
FROM rechnung LEFT JOIN billed USING (nummer)
GROUP BY ALL
