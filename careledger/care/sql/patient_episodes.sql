WITH visits AS (
    SELECT * FROM termin WHERE ausgefallen = 0 AND datum >= 70000
),
patients AS (
    SELECT nr AS rez_nr, min(pat_adr_nr) AS patient_id FROM rezept WHERE pat_adr_nr <> 0 GROUP BY nr
),
gaps AS (
    SELECT *, datum - lag(datum) OVER (PARTITION BY patient_id ORDER BY datum) AS gap
    FROM visits JOIN patients USING (rez_nr)
),
numbered AS (
    SELECT *, (sum(if(gap <= 84, 0, 1)) OVER (PARTITION BY patient_id ORDER BY datum))::INT AS episode_number FROM gaps
)
SELECT
    patient_id,
    episode_number,
    DATE '1801-01-01' + min(datum) AS first_date,
    DATE '1801-01-01' + max(datum) AS last_date,
    count(*) AS visits,
    count(DISTINCT rez_nr) AS receipts,
    sum(coalesce(brutto, 0)::DECIMAL(18, 4))::DECIMAL(20, 4) AS gross_value
FROM numbered
GROUP BY patient_id, episode_number
