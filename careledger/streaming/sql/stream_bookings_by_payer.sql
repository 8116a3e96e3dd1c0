WITH last_rezept AS (
    SELECT DISTINCT ON (nr) * FROM rezept_changes WHERE nr IS NOT NULL ORDER BY nr, change_id DESC
),
codes AS (
    SELECT nr, art FROM last_rezept
    UNION ALL
    SELECT nr, min(art) FROM rezept ANTI JOIN last_rezept USING (nr) GROUP BY nr
),
windows AS (
    SELECT changed_at, rez_nr, brutto, unnest(range(7)) AS days_back
    FROM (SELECT DISTINCT * FROM termin_changes WHERE op = 'I')
)
SELECT
    to_timestamp((floor(epoch(changed_at) / 86400) - days_back) * 86400) AS window_start,
    CASE art WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END AS payer,
    count(*) AS bookings,
    sum(coalesce(brutto, 0)::DECIMAL(18, 4))::DECIMAL(20, 4) AS gross_value
FROM windows LEFT JOIN codes ON codes.nr = rez_nr
GROUP BY ALL
