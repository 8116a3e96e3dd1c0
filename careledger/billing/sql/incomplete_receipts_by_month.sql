SELECT
    date_trunc('month', DATE '1801-01-01' + datum)::DATE AS receipt_month,
    CASE art WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END AS payer,
    count(*) AS invoiced_receipts,
    count(*) FILTER (termine < soll) AS incomplete_receipts,
    incomplete_receipts / invoiced_receipts AS incomplete_share,
    sum(if(termine < soll, soll::BIGINT - termine, 0))::BIGINT AS lost_treatments
FROM rezept
WHERE rec_nummer <> ''
GROUP BY 1, 2
