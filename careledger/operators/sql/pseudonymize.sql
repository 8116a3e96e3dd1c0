SELECT
    nr AS receipt_id,
    pseudonym(pat_name, 'UTF-8') AS name_utf8,
    pseudonym(pat_name, 'UTF-16LE') AS name_utf16,
    pseudonym('study-7:' || pat_name, 'UTF-8') AS name_salted,
    pseudonym('study-7:' || pat_geburtsdatum, 'UTF-8') AS birth_salted,
    pseudonym('study-7:' || pat_versichertennummer, 'UTF-8') AS number_salted
FROM rezept
