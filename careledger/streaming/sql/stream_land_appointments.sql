SELECT
    change_id,
    op,
    changed_at,
    nr AS appointment_id,
    rez_nr AS receipt_id,
    if(datum >= 70000, DATE '1801-01-01' + datum, NULL) AS appointment_date,
    ausgefallen <> 0 AS is_cancelled,
    brutto::DECIMAL(10, 4) AS gross_value,
    pseudonym(text, 'UTF-8') AS text_pseudonym
FROM (SELECT DISTINCT * FROM termin_changes)
WHERE nr IS NOT NULL
