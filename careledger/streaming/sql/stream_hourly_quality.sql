SELECT
    to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
    count(*) AS deliveries,
    count(*) FILTER (nr IS NULL) AS null_keys,
    count(*) FILTER (coalesce(datum, 0) < 70000) AS undated,
    count(*) FILTER (coalesce(mit_kurzname, '') = '') AS unassigned,
    count(*) FILTER (arrived_at > changed_at + INTERVAL 24 HOUR) AS late,
    if(null_keys > 0, 'error', 'pass') AS status
FROM termin_changes
GROUP BY 1
