SELECT
    nr,
    DATE '1801-01-01' + rez_datum AS rez_datum,
    year(DATE '1801-01-01' + pat_geburtsdatum)::INT AS pat_geburtsjahr,
    date_diff('year', DATE '1801-01-01' + pat_geburtsdatum, DATE '1801-01-01' + rez_datum)::INT AS patient_age
FROM rechnzeile
