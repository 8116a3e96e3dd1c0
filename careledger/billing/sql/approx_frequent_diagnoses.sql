SELECT
    dia_diagnose AS diagnosis,
    lei_nummer AS service,
    kas_ik AS ik_number,
    count(*) AS rows_estimate,
    sum(count(*)) OVER ()::BIGINT AS total_rows
FROM rechnzeile
WHERE dia_diagnose <> '' AND lei_nummer <> '' AND kas_ik <> ''
GROUP BY 1, 2, 3
QUALIFY rows_estimate * 500 >= total_rows
