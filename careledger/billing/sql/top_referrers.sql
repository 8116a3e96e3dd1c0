WITH doctors AS (
    SELECT
        ik AS site,
        year(DATE '1801-01-01' + datum)::INT AS receipt_year,
        arz_nummer AS doctor_number,
        count(*) AS receipts,
        sum(coalesce(brutto, 0)::DECIMAL(18, 4))::DECIMAL(20, 4) AS gross_value
    FROM rezept
    WHERE ik <> '' AND arz_nummer <> '' AND datum >= 70000
    GROUP BY ALL
)
SELECT
    site,
    receipt_year,
    row_number() OVER (PARTITION BY site, receipt_year ORDER BY gross_value DESC, doctor_number)::INT AS place,
    doctor_number,
    receipts,
    gross_value,
    gross_value::DOUBLE / nullif(sum(gross_value) OVER (PARTITION BY site, receipt_year), 0)::DOUBLE AS value_share
FROM doctors
QUALIFY place <= 3
