SELECT
    nr, rze_nr, euro,
    pseudonym(pat_name, 'UTF-8') AS pat_name,
    year(DATE '1801-01-01' + pat_geburtsdatum)::INT AS pat_geburtsjahr,
    * EXCLUDE (nr, rze_nr, euro, pat_name, pat_geburtsdatum, pat_versichertennummer)
FROM rechnzeile
