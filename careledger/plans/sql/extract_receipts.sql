SELECT * REPLACE (
    pseudonym(pat_name, 'UTF-8') AS pat_name,
    pseudonym(pat_geburtsdatum::VARCHAR, 'UTF-8') AS pat_geburtsdatum,
    pseudonym(pat_versichertennummer, 'UTF-8') AS pat_versichertennummer,
    pseudonym(arz_name, 'UTF-8') AS arz_name
)
FROM rezept
