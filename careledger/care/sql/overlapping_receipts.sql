WITH visits AS (
    SELECT * FROM termin WHERE ausgefallen = 0 AND datum >= 70000
),
patients AS (
    SELECT nr AS rez_nr, min(pat_adr_nr) AS patient_id FROM rezept WHERE pat_adr_nr <> 0 GROUP BY nr
),
periods AS (
    SELECT rez_nr, patient_id, min(datum) AS first_day, max(datum) AS last_day, list(DISTINCT datum) AS days
    FROM visits JOIN patients USING (rez_nr)
    GROUP BY rez_nr, patient_id
)
SELECT
    a.rez_nr AS receipt_id,
    b.rez_nr AS other_receipt_id,
    a.patient_id,
    DATE '1801-01-01' + greatest(a.first_day, b.first_day) AS overlap_start,
    DATE '1801-01-01' + least(a.last_day, b.last_day) AS overlap_end,
    len(list_intersect(a.days, b.days)) AS shared_visit_days
FROM periods a JOIN periods b ON a.patient_id = b.patient_id AND a.rez_nr < b.rez_nr
WHERE overlap_start <= overlap_end
