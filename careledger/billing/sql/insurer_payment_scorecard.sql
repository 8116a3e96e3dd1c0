WITH live AS (
    SELECT * FROM rechnung i
    WHERE coalesce(stornonummer, '') = ''
        AND NOT EXISTS (FROM rechnung c WHERE c.stornonummer <> '' AND c.stornonummer = i.nummer)
),
insured AS (
    SELECT *, if(eingangsdatum >= datum, eingangsdatum - datum, NULL) AS delay
    FROM live
    WHERE kas_ik <> '' AND datum >= 70000
)
SELECT
    kas_ik AS ik_number,
    year(DATE '1801-01-01' + datum)::INT AS invoice_year,
    count(*) AS invoices,
    count(delay) AS paid_invoices,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_days,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 9 + 9) // 10] AS p90_days,
    sum(coalesce(kuerzung, 0)::DECIMAL(18, 4))::DOUBLE
        / nullif(sum(coalesce(betrag, 0)::DECIMAL(18, 4)), 0)::DOUBLE AS deduction_share
FROM insured
GROUP BY 1, 2
