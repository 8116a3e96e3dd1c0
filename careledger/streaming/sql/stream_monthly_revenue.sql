WITH last_termin AS (
    SELECT DISTINCT ON (nr) * FROM termin_changes WHERE nr IS NOT NULL ORDER BY nr, change_id DESC
),
new_termin AS (
    SELECT * FROM termin ANTI JOIN last_termin USING (nr)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at, arrived_at) FROM last_termin WHERE op <> 'D'
)
SELECT
    date_trunc('month', if(t.datum >= 70000, DATE '1801-01-01' + t.datum, NULL))::DATE AS appointment_month,
    nullif(t.mit_kurzname, '') AS appointment_employee_short,
    count(*) AS appointments,
    sum(coalesce(t.brutto, 0)::DECIMAL(18, 4))::DECIMAL(20, 4) AS appointment_gross_value
FROM new_termin t JOIN rezept r ON r.nr = t.rez_nr
WHERE t.ausgefallen = 0
GROUP BY ALL
