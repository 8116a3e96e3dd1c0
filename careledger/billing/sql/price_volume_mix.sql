WITH years AS (
    SELECT
        lei_nummer AS service,
        year(DATE '1801-01-01' + rez_datum)::INT AS receipt_year,
        coalesce(sum(anzahl), 0)::BIGINT AS quantity,
        coalesce(sum(brutto::DECIMAL(10, 4)), 0)::DECIMAL(20, 4) AS total_gross
    FROM rechnzeile
    WHERE lei_nummer <> '' AND rez_datum >= 70000
    GROUP BY ALL
)
SELECT
    y.*,
    ((y.quantity - p.quantity) * p.total_gross)::DOUBLE / nullif(p.quantity, 0) AS volume_effect,
    (y.total_gross * p.quantity - y.quantity * p.total_gross)::DOUBLE / nullif(p.quantity, 0) AS price_effect
FROM years y LEFT JOIN years p ON p.service = y.service AND p.receipt_year = y.receipt_year - 1
