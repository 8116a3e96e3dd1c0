SELECT
    nr AS appointment_id,
    rez_nr AS receipt_id,
    if(datum >= 70000, DATE '1801-01-01' + datum, NULL) AS appointment_date,
    mit_kurzname AS employee_short,
    kennzeichen AS appointment_type,
    ausgefallen <> 0 AS is_cancelled,
    multi <> 0 AS is_multi,
    nullif(begruendung, '') AS comment,
    DATE '1801-01-01' + changedate AS updated_at,
    brutto::DECIMAL(10, 4) AS gross_value,
    zuzahlung::DECIMAL(10, 4) AS supplementary_value
FROM termin
