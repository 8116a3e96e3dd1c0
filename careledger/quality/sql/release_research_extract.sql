WITH lines AS (
    SELECT pat_name, year(DATE '1801-01-01' + pat_geburtsdatum)::INTEGER AS born, nullif(pat_status, '') AS status,
           nullif(kas_ik, '') AS ik, nullif(dia_diagnose, '') AS code, nullif(lei_nummer, '') AS service,
           anzahl AS quantity, brutto::VARCHAR::DECIMAL(10, 4) AS gross_value
    FROM rechnzeile
    WHERE pat_name != ''
), level0 AS (
    SELECT *, count(DISTINCT pat_name) OVER (PARTITION BY born, status, ik, code) AS patients, 0 AS level FROM lines
), level1 AS (
    SELECT * REPLACE (
        NULL AS status, NULL AS ik, count(DISTINCT pat_name) OVER (PARTITION BY born, code) AS patients, 1 AS level
    )
    FROM level0 WHERE patients < 5
), level2 AS (
    SELECT * REPLACE (
        born // 10 * 10 AS born, count(DISTINCT pat_name) OVER (PARTITION BY born // 10, code) AS patients, 2 AS level
    )
    FROM level1 WHERE patients < 5
), level3 AS (
    SELECT * REPLACE (code[:3] AS code, count(DISTINCT pat_name) OVER (PARTITION BY born, code[:3]) AS patients, 3 AS level)
    FROM level2 WHERE patients < 5
)
SELECT level AS coarsening_level, born AS birth_year, status AS patient_status, ik AS ik_number, code AS diagnosis,
       service, quantity, gross_value
FROM (FROM level0 UNION ALL FROM level1 UNION ALL FROM level2 UNION ALL FROM level3)
WHERE patients >= 5
