WITH folded AS (
    SELECT
        nr,
        translate(trim(pat_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS patient,
        translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS note
    FROM rezept
    WHERE trim(pat_name, ' ') <> ''
)
SELECT 'rechnung.name' AS source_column, id AS record_id
FROM rechnung
WHERE kas_ik IS DISTINCT FROM ''
    AND translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        IN (SELECT patient FROM folded)
UNION ALL
SELECT 'rezept.text', nr FROM folded WHERE contains(note, patient)
