SELECT
    id,
    betrag::DECIMAL(10, 4) AS betrag,
    mwst::DECIMAL(10, 4) AS mwst,
    kuerzung::DECIMAL(10, 4) AS kuerzung,
    nullif(teilzahlung, 0)::DECIMAL(10, 4) AS teilzahlung
FROM rechnung
