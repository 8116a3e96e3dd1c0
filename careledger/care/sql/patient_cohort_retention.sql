WITH visits AS (
    SELECT * FROM termin WHERE ausgefallen = 0 AND datum >= 70000
),
patients AS (
    SELECT nr AS rez_nr, min(pat_adr_nr) AS patient_id FROM rezept WHERE pat_adr_nr <> 0 GROUP BY nr
),
months AS (
    SELECT DISTINCT patient_id, date_trunc('month', DATE '1801-01-01' + datum)::DATE AS month
    FROM visits JOIN patients USING (rez_nr)
    WHERE DATE '1801-01-01' + datum <= '2024-10-15'
),
cohorts AS (
    SELECT patient_id, min(month) AS cohort_month FROM months GROUP BY patient_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS months_since,
    count(*) AS patients,
    count(*) / (SELECT count(*) FROM cohorts c WHERE c.cohort_month = cohorts.cohort_month) AS retention
FROM months JOIN cohorts USING (patient_id)
GROUP BY cohorts.cohort_month, month
