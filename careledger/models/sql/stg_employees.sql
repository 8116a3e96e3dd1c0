SELECT
    nr AS employee_id,
    kurzname AS employee_short,
    name AS employee_name,
    nachname AS employee_lastname,
    nullif(vorname, '') AS employee_firstname,
    nullif(geschlecht, '') AS employee_sex,
    ausgeschieden <> 0 AS employee_dismissed,
    DATE '1801-01-01' + changedate AS updated_at
FROM mitarbeiter
