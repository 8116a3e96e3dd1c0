WITH held AS (
    SELECT
        t.nr AS id,
        if(t.datum >= 70000, DATE '1801-01-01' + t.datum, NULL) AS day,
        CASE r.art WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END AS payer
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr
    WHERE t.ausgefallen = 0
)
SELECT date_trunc('month', day)::DATE AS appointment_month, payer AS receipt_type, count(id) AS appointments
FROM held
GROUP BY ALL
