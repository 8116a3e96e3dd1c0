-- As of 2024-10-15, which is day 81737.
WITH observed AS (
    SELECT
        CASE art WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END AS payer,
        coalesce(eingangsdatum BETWEEN 70000 AND 81737, false) AS paid,
        greatest(if(paid, eingangsdatum, 81737) - datum, 0) AS days
    FROM rechnung i
    WHERE datum BETWEEN 70000 AND 81737
        AND betrag::DECIMAL(18, 4) > 0
        AND coalesce(stornonummer, '') = ''
        AND NOT EXISTS (SELECT 1 FROM rechnung c WHERE c.stornonummer = i.nummer AND c.stornonummer <> '')
),
steps AS (
    SELECT
        payer,
        days,
        (SELECT count(*) FROM observed later WHERE later.payer = o.payer AND later.days >= o.days) AS open_invoices,
        count(*) AS paid_invoices
    FROM observed o
    WHERE paid
    GROUP BY payer, days
)
SELECT
    payer,
    days AS days_since_issue,
    open_invoices,
    paid_invoices,
    1 - product(1 - paid_invoices / open_invoices) OVER (PARTITION BY payer ORDER BY days) AS paid_share
FROM steps
