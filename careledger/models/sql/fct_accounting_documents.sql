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
    i.id AS invoice_id,
    i.nummer AS invoice_number,
    (i.stornonummer <> '') IS TRUE AS is_cancellation,
    nullif(i.stornonummer, '') AS cancellation_invoice_number,
    DATE '1801-01-01' + i.datum AS invoice_date,
    DATE '1801-01-01' + i.faelligkeitsdatum AS due_date,
    DATE '1801-01-01' + i.one AS first_dunning_date,
    DATE '1801-01-01' + i.two AS second_dunning_date,
    DATE '1801-01-01' + i.three AS third_dunning_date,
    i.art AS invoice_recipient_type,
    if(i.kas_ik = '', pseudonym(i.name, 'UTF-8'), i.name) AS recipient_name,
    i.zustand AS invoice_status,
    i.betrag::DECIMAL(10, 4) AS total_gross,
    nullif(i.teilzahlung, 0)::DECIMAL(10, 4) AS partial_payment,
    i.kuerzung::DECIMAL(10, 4) AS deduction,
    l.rez_nr AS receipt_id,
    pseudonym(l.pat_name, 'UTF-8') AS patient_name,
    year(DATE '1801-01-01' + l.pat_geburtsdatum)::INT AS patient_year_of_birth,
    year(DATE '1801-01-01' + l.rez_datum)::INT - patient_year_of_birth AS patient_age,
    nullif(l.kas_name, '') AS insurance_name,
    l.brutto::DECIMAL(10, 4) AS line_total_gross,
    l.zuzahlung::DECIMAL(10, 4) AS supplement,
    l.netto::DECIMAL(10, 4) AS total_net,
    l.eigenanteil::DECIMAL(10, 4) AS own_share,
    l.pauschale::DECIMAL(10, 4) AS flat_rate
FROM repaired i LEFT JOIN rechnzeile l ON l.rec_nummer = i.nummer
