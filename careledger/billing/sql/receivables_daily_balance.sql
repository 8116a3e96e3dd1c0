-- Day 81737 is 2024-10-15.
WITH live AS (
    SELECT * FROM rechnung i
    WHERE coalesce(stornonummer, '') = ''
        AND NOT EXISTS (FROM rechnung c WHERE c.stornonummer <> '' AND c.stornonummer = i.nummer)
),
taken AS (
    SELECT * FROM live WHERE datum >= 70000
),
calendar AS (
    SELECT unnest(generate_series(min(datum), 81737))::INT AS day FROM taken
)
SELECT
    DATE '1801-01-01' + day AS balance_date,
    count(datum) AS open_invoices,
    sum(coalesce(betrag, 0)::DECIMAL(18, 4))::DECIMAL(20, 4) AS open_amount
FROM calendar LEFT JOIN taken ON datum <= day AND day < coalesce(nullif(eingangsdatum, 0), 81738)
GROUP BY day
