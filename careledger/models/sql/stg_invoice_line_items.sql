SELECT
    nr AS invoice_line_item_id,
    rec_nummer AS invoice_number,
    rez_nr AS receipt_id,
    pseudonym(pat_name, 'UTF-8') AS patient_name,
    year(DATE '1801-01-01' + pat_geburtsdatum)::INT AS patient_year_of_birth,
    year(DATE '1801-01-01' + rez_datum)::INT - patient_year_of_birth AS patient_age,
    nullif(pat_status, '') AS patient_status,
    DATE '1801-01-01' + von AS receipt_from,
    DATE '1801-01-01' + bis AS receipt_to,
    text,
    nullif(abrechnungscode, '') AS billing_code,
    DATE '1801-01-01' + rez_datum AS invoice_date,
    nullif(kas_ik, '') AS ik_number,
    nullif(kas_name, '') AS insurance_name,
    tar_name AS tariff_name,
    nullif(dia_diagnose, '') AS diagnosis,
    arbeitsunfall <> 0 AS work_accident,
    faktor::DECIMAL(10, 4) AS faktor,
    anzahl AS number_of_line_items,
    brutto::DECIMAL(10, 4) AS total_gross,
    zuzahlung::DECIMAL(10, 4) AS supplement,
    netto::DECIMAL(10, 4) AS total_net,
    eigenanteil::DECIMAL(10, 4) AS own_share,
    pauschale::DECIMAL(10, 4) AS flat_rate
FROM rechnzeile
