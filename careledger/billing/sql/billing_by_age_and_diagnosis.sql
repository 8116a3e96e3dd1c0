WITH paired AS (
    SELECT l.*, year(DATE '1801-01-01' + l.rez_datum) - year(DATE '1801-01-01' + l.pat_geburtsdatum) AS age
    FROM rechnung i JOIN rechnzeile l ON l.rec_nummer = i.nummer
)
SELECT
    if(age BETWEEN 0 AND 119, age // 10 * 10, NULL)::INT AS age_band,
    nullif(dia_diagnose, '') AS diagnosis,
    count(DISTINCT nullif(pat_name, '')) AS patients,
    count(DISTINCT nullif(rez_nr, 0)) AS receipts,
    sum(coalesce(brutto, 0)::DECIMAL(18, 4))::DECIMAL(20, 4) AS total_gross
FROM paired
GROUP BY ALL
