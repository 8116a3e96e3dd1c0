WITH RECURSIVE numbers AS (
    SELECT
        nummer,
        coalesce(min(nullif(stornonummer, '')), min(nullif(rec_nummer, ''))) AS follows,
        sum(coalesce(betrag, 0)::DECIMAL(18, 4))::DECIMAL(20, 4) AS amount
    FROM rechnung
    WHERE nummer <> ''
    GROUP BY nummer
),
chains AS (
    SELECT nummer, nummer AS root_number, 0 AS depth, amount AS running_amount
    FROM numbers
    WHERE (follows IN (SELECT nummer FROM numbers)) IS NOT TRUE
    UNION ALL
    SELECT n.nummer, c.root_number, c.depth + 1, (c.running_amount + n.amount)::DECIMAL(20, 4)
    FROM chains c JOIN numbers n ON n.follows = c.nummer
)
SELECT nummer AS invoice_number, root_number, depth, running_amount, depth IS NULL AS in_loop
FROM numbers LEFT JOIN chains USING (nummer)
