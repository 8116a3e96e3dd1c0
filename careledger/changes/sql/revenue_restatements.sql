WITH last_termin AS (
    SELECT DISTINCT ON (nr) * FROM termin_changes WHERE nr IS NOT NULL ORDER BY nr, change_id DESC
),
both_states AS (
    SELECT false AS is_new, nr, datum, ausgefallen, brutto FROM termin
    UNION ALL
    SELECT true, nr, datum, ausgefallen, brutto FROM termin ANTI JOIN last_termin USING (nr)
    UNION ALL
    SELECT true, nr, datum, ausgefallen, brutto FROM last_termin WHERE op <> 'D'
),
compared AS (
    SELECT
        nr,
        date_trunc('month', DATE '1801-01-01' + if(datum >= 70000, datum, NULL))::DATE AS appointment_month,
        coalesce(sum(brutto::DECIMAL(10, 4)) FILTER (NOT is_new), 0) AS old_value,
        coalesce(sum(brutto::DECIMAL(10, 4)) FILTER (is_new), 0) AS new_value
    FROM both_states
    WHERE ausgefallen = 0
    GROUP BY ALL
)
SELECT
    appointment_month,
    sum(old_value)::DECIMAL(20, 4) AS reported_value,
    count(*) FILTER (new_value <> old_value) AS changed_appointments,
    sum(greatest(new_value - old_value, 0))::DECIMAL(20, 4) AS increases,
    sum(least(new_value - old_value, 0))::DECIMAL(20, 4) AS decreases,
    sum(new_value)::DECIMAL(20, 4) AS restated_value
FROM compared
GROUP BY appointment_month
