WITH tested (model, column_name, key_value) AS (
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
)
SELECT
    model,
    column_name,
    rule,
    count(failed.rule) AS failures,
    if(failures = 0, 'pass', severity) AS status
FROM rules LEFT JOIN failed USING (model, column_name, rule)
GROUP BY model, column_name, rule, severity
