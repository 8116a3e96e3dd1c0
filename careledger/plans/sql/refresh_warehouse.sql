WITH sound AS (
    SELECT
        (SELECT count(*) = count(DISTINCT nr) FROM rezept)
            AND (SELECT count(*) = count(DISTINCT nr) FROM termin) AS treatment,
        (SELECT count(*) = count(DISTINCT id) FROM rechnung)
            AND (SELECT count(*) = count(DISTINCT nr) FROM rechnzeile) AS accounting
),
sizes (entity, n) AS (
    SELECT 'appointments', count(*) FROM termin
    UNION ALL SELECT 'employees', count(*) FROM mitarbeiter
    UNION ALL SELECT 'receipts', count(*) FROM rezept
    UNION ALL SELECT 'invoices', count(*) FROM rechnung
    UNION ALL SELECT 'invoice_line_items', count(*) FROM rechnzeile
),
marts (mart, built, n) AS (
    SELECT 'fct_receipts_to_appointments', (SELECT treatment FROM sound), count(*)
    FROM rezept r LEFT JOIN termin t ON t.rez_nr = r.nr
    UNION ALL
    SELECT 'dim_receipts', (SELECT treatment FROM sound), count(DISTINCT (r.nr, t.mit_kurzname, r.soll, r.termine))
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr AND t.ausgefallen = 0 AND t.mit_kurzname <> ''
    UNION ALL
    SELECT 'fct_accounting_documents', (SELECT accounting FROM sound), count(*)
    FROM rechnung i LEFT JOIN rechnzeile l ON l.rec_nummer = i.nummer
),
tested (model, column_name, key_value) AS (
    SELECT 'stg_appointments', 'appointment_id', nr FROM termin
    UNION ALL SELECT 'stg_employees', 'employee_id', nr FROM mitarbeiter
    UNION ALL SELECT 'stg_receipts', 'receipt_id', nr FROM rezept
    UNION ALL SELECT 'stg_invoices', 'invoice_id', id FROM rechnung
    UNION ALL SELECT 'stg_invoice_line_items', 'invoice_line_item_id', nr FROM rechnzeile
    UNION ALL SELECT 'stg_invoices', 'receipt_id', rez_nr FROM rechnung
),
rules (model, column_name, rule, severity) AS (
    VALUES
        ('stg_appointments', 'appointment_id', 'unique', 'error'),
        ('stg_appointments', 'appointment_id', 'not_null', 'error'),
        ('stg_employees', 'employee_id', 'unique', 'error'),
        ('stg_employees', 'employee_id', 'not_null', 'error'),
        ('stg_receipts', 'receipt_id', 'unique', 'error'),
        ('stg_receipts', 'receipt_id', 'not_null', 'error'),
        ('stg_invoices', 'invoice_id', 'unique', 'error'),
        ('stg_invoices', 'invoice_id', 'not_null', 'error'),
        ('stg_invoice_line_items', 'invoice_line_item_id', 'unique', 'error'),
        ('stg_invoice_line_items', 'invoice_line_item_id', 'not_null', 'error'),
        ('stg_invoices', 'receipt_id', 'unique', 'warn')
),
failed AS (
    SELECT model, column_name, 'not_null' AS rule FROM tested WHERE key_value IS NULL
    UNION ALL
    SELECT model, column_name, 'unique' FROM tested GROUP BY model, column_name, key_value HAVING count(key_value) > 1
),
report AS (
    SELECT
        model,
        column_name,
        rule,
        count(failed.rule) AS failures,
        if(failures = 0, 'pass', severity) AS status
    FROM rules LEFT JOIN failed USING (model, column_name, rule)
    GROUP BY model, column_name, rule, severity
)
SELECT 'stg_' || entity AS node, 'view' AS kind, 'built' AS status, n AS row_count FROM sizes
UNION ALL SELECT concat_ws('.', model, column_name, rule), 'test', status, failures FROM report
UNION ALL SELECT mart, 'table', if(built, 'built', 'skipped'), if(built, n, NULL) FROM marts
