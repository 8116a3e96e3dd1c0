SELECT
    nr AS receipt_id,
    nullif(rec_nummer, '') AS invoice_number,
    euro <> 0 AS is_euro,
    art AS receipt_type,
    DATE '1801-01-01' + datum AS receipt_date,
    soll AS number_of_treatments,
    termine AS number_of_appointments,
    ausgefallen AS number_of_cancellations,
    verordnung AS prescription_number,
    DATE '1801-01-01' + behandlungsbeginn AS treatment_start,
    hausbesuch <> 0 AS is_house_call,
    heim <> 0 AS is_retirement_home,
    bericht AS report,
    gruppentherapie <> 0 AS is_group_therapy,
    kilometer::DECIMAL(10, 4) AS kilometers,
    brutto::DECIMAL(10, 4) AS gross_amount,
    zuzahlung::DECIMAL(10, 4) AS supplementary_payment,
    pauschale::DECIMAL(10, 4) AS flat_rate,
    netto::DECIMAL(10, 4) AS net_amount,
    mwst::DECIMAL(10, 4) AS vat,
    ausfall::DECIMAL(10, 4) AS cancellation,
    zuz_status AS supplementary_payment_status,
    DATE '1801-01-01' + zuz_datum AS supplementary_payment_date,
    zuz_mit_kurzname AS supplementary_payment_employee_short,
    zuz_betrag AS supplementary_payment_amount,
    zuz_mahnung AS supplementary_payment_reminder,
    eigenanteil AS own_share,
    mit_kurzname AS employee_short,
    nullif(kas_ik, '') AS insurance_ik,
    nullif(kas_name, '') AS insurance_name,
    DATE '1801-01-01' + changedate AS updated_at
FROM rezept
