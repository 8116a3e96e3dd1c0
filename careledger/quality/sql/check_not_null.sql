WITH counts (model, column_name, rows_checked, null_rows) AS (
    SELECT 'stg_appointments', 'appointment_id', count(*), count(*) - count(nr) FROM termin
    UNION ALL SELECT 'stg_employees', 'employee_id', count(*), count(*) - count(nr) FROM mitarbeiter
    UNION ALL SELECT 'stg_receipts', 'receipt_id', count(*), count(*) - count(nr) FROM rezept
    UNION ALL SELECT 'stg_invoices', 'invoice_id', count(*), count(*) - count(id) FROM rechnung
    UNION ALL SELECT 'stg_invoice_line_items', 'invoice_line_item_id', count(*), count(*) - count(nr) FROM rechnzeile
)
SELECT * FROM counts
