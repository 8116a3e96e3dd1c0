WITH last_rezept AS (
    SELECT DISTINCT ON (nr) * FROM rezept_changes WHERE nr IS NOT NULL ORDER BY nr, change_id DESC
),
new_rezept AS (
    SELECT * FROM rezept ANTI JOIN last_rezept USING (nr)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at, arrived_at) FROM last_rezept WHERE op <> 'D'
),
last_termin AS (
    SELECT DISTINCT ON (nr) * FROM termin_changes WHERE nr IS NOT NULL ORDER BY nr, change_id DESC
),
new_termin AS (
    SELECT * FROM termin ANTI JOIN last_termin USING (nr)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at, arrived_at) FROM last_termin WHERE op <> 'D'
)
SELECT
    r.nr AS receipt_id,
    t.nr AS appointment_id,
    nullif(r.rec_nummer, '') AS invoice_number,
    DATE '1801-01-01' + r.datum AS receipt_date,
    if(t.datum >= 70000, DATE '1801-01-01' + t.datum, NULL) AS appointment_date,
    nullif(r.mit_kurzname, '') AS receipt_employee_short,
    nullif(t.mit_kurzname, '') AS appointment_employee_short,
    nullif(r.kas_name, '') AS insurance_name,
    r.art AS receipt_type,
    r.soll AS number_of_treatments,
    r.termine AS number_of_appointments,
    r.ausgefallen AS number_of_cancellations,
    (r.rec_nummer <> '' AND r.termine < r.soll) IS TRUE AS is_receipt_incomplete,
    t.kennzeichen AS appointment_type,
    t.ausgefallen <> 0 AS is_cancelled,
    r.hausbesuch <> 0 AS is_house_call,
    r.heim <> 0 AS is_retirement_home,
    t.brutto::DECIMAL(10, 4) AS appointment_gross_value,
    t.zuzahlung::DECIMAL(10, 4) AS appointment_supplementary_value,
    r.brutto::DECIMAL(10, 4) AS receipt_gross_value,
    r.netto::DECIMAL(10, 4) AS receipt_net_value,
    r.zuzahlung::DECIMAL(10, 4) AS receipt_supplementary_value,
    r.pauschale::DECIMAL(10, 4) AS receipt_flat_rate
FROM new_rezept r LEFT JOIN new_termin t ON t.rez_nr = r.nr
