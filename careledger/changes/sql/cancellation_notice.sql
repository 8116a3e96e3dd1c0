WITH first_cancellations AS (
    SELECT DISTINCT ON (nr) *
    FROM termin_changes
    WHERE nr IS NOT NULL AND op <> 'D' AND ausgefallen <> 0 AND datum >= 70000
    ORDER BY nr, change_id
)
SELECT
    (DATE '1801-01-01' + datum - make_timestamp(epoch_us(changed_at))::DATE)::INT AS notice_days,
    count(*) AS cancellations,
    sum(coalesce(brutto, 0)::DECIMAL(10, 4))::DECIMAL(20, 4) AS lost_value
FROM first_cancellations c
WHERE NOT EXISTS (SELECT 1 FROM termin t WHERE t.nr = c.nr AND t.ausgefallen <> 0)
GROUP BY ALL
