WITH held AS (
    SELECT
        r.nr AS receipt,
        DATE '1801-01-01' + r.datum AS issued,
        t.brutto::DECIMAL(10, 4) AS value
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr
    WHERE t.ausgefallen = 0
)
SELECT count(DISTINCT receipt) AS number_of_new_receipts, sum(value)::DECIMAL(20, 4) AS gross_value_of_new_receipts
FROM held
WHERE issued >= '2024-07-01'
