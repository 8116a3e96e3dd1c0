SELECT * REPLACE (pseudonym(text, 'UTF-8') AS text) FROM termin
