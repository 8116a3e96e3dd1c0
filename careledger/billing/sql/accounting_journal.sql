WITH amounts AS (
    SELECT datum, eingangsdatum AS paid, abschreibungsdatum AS written_off,
           coalesce(betrag::VARCHAR::DECIMAL(18, 4), 0) AS due, coalesce(mwst::VARCHAR::DECIMAL(18, 4), 0) AS vat,
           coalesce(kuerzung::VARCHAR::DECIMAL(18, 4), 0) AS deducted,
           coalesce(abschreibung::VARCHAR::DECIMAL(18, 4), 0) AS lost
    FROM rechnung
), journal(day, account, amount) AS (
    SELECT datum, 'receivables', due FROM amounts
    UNION ALL SELECT datum, 'vat', -vat FROM amounts
    UNION ALL SELECT datum, 'revenue', vat - due FROM amounts
    UNION ALL SELECT paid, 'receivables', -due FROM amounts WHERE paid != 0
    UNION ALL SELECT paid, 'deductions', deducted FROM amounts WHERE paid != 0
    UNION ALL SELECT paid, 'bank', due - deducted FROM amounts WHERE paid != 0
    UNION ALL SELECT written_off, 'receivables', -lost FROM amounts WHERE written_off != 0
    UNION ALL SELECT written_off, 'write_offs', lost FROM amounts WHERE written_off != 0
), months AS (
    SELECT account, CASE WHEN day >= 70000 THEN date_trunc('month', DATE '1801-01-01' + day)::DATE END AS posting_month,
           count(*) AS postings, sum(greatest(amount, 0))::DECIMAL(20, 4) AS debit,
           sum(greatest(-amount, 0))::DECIMAL(20, 4) AS credit
    FROM journal
    WHERE amount != 0
    GROUP BY ALL
)
SELECT *, (sum(debit - credit) OVER (PARTITION BY account ORDER BY posting_month NULLS FIRST))::DECIMAL(20, 4) AS balance
FROM months
