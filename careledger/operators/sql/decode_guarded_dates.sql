SELECT
    nr,
    if(datum >= 70000, DATE '1801-01-01' + datum, NULL) AS datum,
    DATE '1801-01-01' + nullif(changedate, 0) AS changedate
FROM termin
