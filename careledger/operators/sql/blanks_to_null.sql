SELECT
    nr,
    nullif(rec_nummer, '') AS rec_nummer,
    nullif(kas_ik, '') AS kas_ik,
    nullif(kas_name, '') AS kas_name
FROM rezept
