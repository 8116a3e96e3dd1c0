SELECT * FROM mitarbeiter
