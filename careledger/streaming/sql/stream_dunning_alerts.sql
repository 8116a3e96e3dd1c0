WITH starting AS (
    SELECT
        id,
        max(len(list_distinct([nullif(mahndatum_1, 0), nullif(mahndatum_2, 0), nullif(mahndatum_3, 0)]))) AS level
    FROM rechnung
    GROUP BY id
),
reached AS (
    SELECT
        id, change_id, changed_at, betrag,
        1 + unnest(range(len(list_distinct([nullif(mahndatum_1, 0), nullif(mahndatum_2, 0), nullif(mahndatum_3, 0)]))))
            AS dunning_level
    FROM rechnung_changes
    WHERE id IS NOT NULL AND op <> 'D'
)
SELECT
    id AS invoice_id,
    dunning_level::INT AS dunning_level,
    change_id,
    changed_at,
    betrag::DECIMAL(10, 4) AS total_gross
FROM reached LEFT JOIN starting USING (id)
WHERE dunning_level > coalesce(level, 0)
QUALIFY row_number() OVER (PARTITION BY id, dunning_level ORDER BY change_id) = 1
