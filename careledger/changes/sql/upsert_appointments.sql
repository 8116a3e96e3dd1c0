WITH last_termin AS (
    SELECT DISTINCT ON (nr) * FROM termin_changes WHERE nr IS NOT NULL ORDER BY nr, change_id DESC
),
new_termin AS (
    SELECT * FROM termin ANTI JOIN last_termin USING (nr)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at, arrived_at) FROM last_termin WHERE op <> 'D'
)
SELECT t.* REPLACE (pseudonym(t.text, 'UTF-8') AS text), c.change_id AS last_change_id
FROM new_termin t LEFT JOIN last_termin c ON c.nr = t.nr
