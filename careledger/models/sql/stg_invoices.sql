WITH repaired AS (
    SELECT
        *,
        CASE WHEN mahndatum_1 <> 0 THEN mahndatum_1 WHEN mahndatum_2 <> 0 THEN mahndatum_2
            WHEN mahndatum_3 <> 0 THEN mahndatum_3 END AS one,
        nullif(CASE WHEN mahndatum_2 <> 0 THEN mahndatum_2 WHEN mahndatum_3 <> 0 THEN mahndatum_3 END, one) AS two,
        nullif(CASE WHEN mahndatum_3 <> 0 THEN mahndatum_3 END, two) AS three
    FROM rechnung
)
SELECT
    id AS invoice_id,
    nummer AS invoice_number,
    nullif(stornonummer, '') AS cancellation_invoice_number,
    nachberechnung <> 0 AS subsequent_billing,
    rez_nr AS receipt_id,
    sen_nr AS delivery_id,
    DATE '1801-01-01' + datum AS invoice_date,
    DATE '1801-01-01' + von AS invoice_valid_from,
    DATE '1801-01-01' + bis AS invoice_valid_to,
    DATE '1801-01-01' + faelligkeitsdatum AS due_date,
    DATE '1801-01-01' + one AS first_dunning_date,
    DATE '1801-01-01' + two AS second_dunning_date,
    DATE '1801-01-01' + three AS third_dunning_date,
    DATE '1801-01-01' + nullif(eingangsdatum, 0) AS receipt_date,
    DATE '1801-01-01' + nullif(changedate, 0) AS updated_at_date,
    emp_nr AS recipient_id,
    art AS invoice_recipient_type,
    nullif(kas_ik, '') AS ik_number,
    if(kas_ik = '', pseudonym(name, 'UTF-8'), name) AS recipient_name,
    if(land = 'D', 'DE', 'unknown') AS recipient_country_code,
    plz AS recipient_postal_code,
    ort AS recipient_city,
    zustand AS invoice_status,
    coalesce(versendet, 0) <> 0 AS sent,
    betrag::DECIMAL(10, 4) AS total_gross,
    mwst::DECIMAL(10, 4) AS total_vat,
    nullif(teilzahlung, 0)::DECIMAL(10, 4) AS partial_payment,
    kuerzung::DECIMAL(10, 4) AS deduction
FROM repaired
