WITH headers AS (
    SELECT nummer AS invoice_number, count(*) AS n, sum(coalesce(betrag, 0)::DECIMAL(18, 4)) AS amount
    FROM rechnung
    GROUP BY nummer
),
claims AS (
    SELECT
        rec_nummer,
        count(*) AS n,
        sum(coalesce(netto, 0)::DECIMAL(18, 4)) - max(coalesce(pauschale, 0)::DECIMAL(18, 4)) AS amount
    FROM rechnzeile
    GROUP BY rec_nummer, rez_nr
),
lines AS (
    SELECT rec_nummer AS invoice_number, sum(n) AS n, sum(amount) AS amount FROM claims GROUP BY rec_nummer
)
SELECT
    invoice_number,
    coalesce(headers.n, 0) AS header_rows,
    coalesce(lines.n, 0)::BIGINT AS line_rows,
    headers.amount::DECIMAL(20, 4) AS header_amount,
    lines.amount::DECIMAL(20, 4) AS line_amount,
    CASE WHEN header_rows = 0 THEN 'no_header' WHEN line_rows = 0 THEN 'no_lines' WHEN header_rows > 1 THEN 'ambiguous'
        WHEN abs(header_amount - line_amount) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM headers FULL JOIN lines USING (invoice_number)
WHERE invoice_number <> ''
