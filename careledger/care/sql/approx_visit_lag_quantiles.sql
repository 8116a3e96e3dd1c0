WITH sorted AS (
    SELECT
        year(DATE '1801-01-01' + r.datum)::INT AS receipt_year,
        CASE r.art WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END AS payer,
        list_sort(list(t.datum - r.datum)) AS lags
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr
    WHERE t.ausgefallen = 0 AND t.datum >= 70000 AND r.datum >= 70000
    GROUP BY 1, 2
)
SELECT
    receipt_year,
    payer,
    len(lags) AS visits,
    lags[(len(lags) * 50 + 99) // 100] AS p50_days,
    lags[(len(lags) * 90 + 99) // 100] AS p90_days,
    lags[(len(lags) * 99 + 99) // 100] AS p99_days
FROM sorted
