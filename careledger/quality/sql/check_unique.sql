WITH tested (model, column_name, key_value) AS (
    SELECT 'stg_appointments', 'appointment_id', nr FROM termin
    UNION ALL SELECT 'stg_employees', 'employee_id', nr FROM mitarbeiter
    UNION ALL SELECT 'stg_receipts', 'receipt_id', nr FROM rezept
    UNION ALL SELECT 'stg_invoices', 'invoice_id', id FROM rechnung
    UNION ALL SELECT 'stg_invoice_line_items', 'invoice_line_item_id', nr FROM rechnzeile
    UNION ALL SELECT 'stg_invoices', 'receipt_id', rez_nr FROM rechnung
)
SELECT *, count(*) AS occurrences FROM tested WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
