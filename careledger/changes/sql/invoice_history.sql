WITH entries AS (
    SELECT DISTINCT id, change_id, changed_at, op, zustand, teilzahlung, eingangsdatum FROM rechnung_changes
    UNION ALL
    SELECT id, NULL, NULL, 'I', zustand, teilzahlung, eingangsdatum
    FROM rechnung
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
states AS (
    SELECT
        id, change_id, changed_at,
        op <> 'D' AS present,
        zustand AS invoice_status,
        nullif(teilzahlung::DECIMAL(10, 4), 0) AS partial_payment,
        DATE '1801-01-01' + nullif(eingangsdatum, 0) AS paid_date,
        if(present, to_json([invoice_status, partial_payment::VARCHAR, paid_date::VARCHAR])::VARCHAR, '') AS state
    FROM entries
    WHERE id IS NOT NULL
),
turns AS (
    SELECT * FROM states QUALIFY state <> lag(state, 1, '') OVER (PARTITION BY id ORDER BY change_id NULLS FIRST)
),
closed AS (
    SELECT *, lead(change_id) OVER life AS closed_by, lead(changed_at) OVER life AS valid_to
    FROM turns
    WINDOW life AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
)
SELECT
    id AS invoice_id,
    (row_number() OVER (PARTITION BY id ORDER BY change_id NULLS FIRST))::INT AS version,
    invoice_status,
    partial_payment,
    paid_date,
    change_id AS opened_by,
    changed_at AS valid_from,
    closed_by,
    valid_to
FROM closed
WHERE present
