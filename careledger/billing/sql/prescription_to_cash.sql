WITH visits AS (
    SELECT * FROM termin WHERE ausgefallen = 0 AND datum >= 70000
),
milestones AS (
    SELECT
        datum,
        art,
        (SELECT min(v.datum) FROM visits v WHERE v.rez_nr = r.nr) AS treated_on,
        (SELECT min(i.datum) FROM rechnung i
            WHERE i.nummer = r.rec_nummer AND i.nummer <> '' AND i.datum >= 70000) AS invoiced_on,
        (SELECT min(i.eingangsdatum) FROM rechnung i
            WHERE i.nummer = r.rec_nummer AND i.nummer <> '' AND i.eingangsdatum >= 70000) AS paid_on
    FROM rezept r
    WHERE datum >= 70000
)
SELECT
    date_trunc('month', DATE '1801-01-01' + datum)::DATE AS receipt_month,
    CASE art WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END AS payer,
    count(*) AS receipts,
    count(treated_on) AS treated,
    count(invoiced_on) AS invoiced,
    count(paid_on) AS paid,
    avg(treated_on - datum) AS days_to_treatment,
    avg(invoiced_on - datum) AS days_to_invoice,
    avg(paid_on - datum) AS days_to_payment
FROM milestones
GROUP BY ALL
