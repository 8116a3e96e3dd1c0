SELECT nr, year(DATE '1801-01-01' + pat_geburtsdatum)::INT AS pat_geburtsjahr FROM rechnzeile
