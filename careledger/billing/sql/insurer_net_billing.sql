WITH claimed AS (
    SELECT
        kas_ik,
        max(rez_datum) AS day,
        sum(coalesce(brutto, 0)::DECIMAL(18, 4)) AS gross,
        sum(coalesce(netto, 0)::DECIMAL(18, 4)) AS net,
        max(coalesce(pauschale, 0)::DECIMAL(18, 4)) AS fee
    FROM rechnzeile
    WHERE kas_ik <> ''
    GROUP BY kas_ik, rec_nummer, rez_nr
)
SELECT
    kas_ik AS ik_number,
    date_trunc('month', DATE '1801-01-01' + day)::DATE AS receipt_month,
    count(*) AS claims,
    sum(gross)::DECIMAL(20, 4) AS total_gross,
    sum(net)::DECIMAL(20, 4) AS total_net,
    sum(fee)::DECIMAL(20, 4) AS flat_rate,
    sum(net - fee)::DECIMAL(20, 4) AS amount_due
FROM claimed
GROUP BY ALL
