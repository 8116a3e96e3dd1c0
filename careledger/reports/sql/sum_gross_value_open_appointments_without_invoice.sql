SELECT sum(t.brutto::DECIMAL(10, 4))::DECIMAL(20, 4) AS open_gross_value
FROM rezept r JOIN termin t ON t.rez_nr = r.nr
WHERE coalesce(r.rec_nummer, '') = '' AND year(DATE '1801-01-01' + t.datum) = 2024
