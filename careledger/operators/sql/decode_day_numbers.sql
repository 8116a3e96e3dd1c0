SELECT
    nr,
    DATE '1801-01-01' + datum AS datum,
    DATE '1801-01-01' + behandlungsbeginn AS behandlungsbeginn,
    DATE '1801-01-01' + zuz_datum AS zuz_datum,
    DATE '1801-01-01' + changedate AS changedate
FROM rezept
