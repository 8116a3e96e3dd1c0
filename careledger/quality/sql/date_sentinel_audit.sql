-- Day 81737 is 2024-10-15.
WITH audited (table_name, column_name) AS (
    SELECT 'termin', unnest(['datum', 'changedate'])
    UNION ALL SELECT 'mitarbeiter', unnest(['changedate'])
    UNION ALL SELECT 'rezept', unnest(['datum', 'behandlungsbeginn', 'zuz_datum', 'changedate'])
    UNION ALL SELECT 'rechnung', unnest(['datum', 'von', 'bis', 'faelligkeitsdatum', 'mahndatum_1'])
    UNION ALL SELECT 'rechnung', unnest(['mahndatum_2', 'mahndatum_3', 'eingangsdatum', 'changedate'])
    UNION ALL SELECT 'rechnzeile', unnest(['von', 'bis', 'rez_datum'])
),
days (table_name, column_name, day) AS (
    SELECT 'termin', 'datum', datum FROM termin
    UNION ALL SELECT 'termin', 'changedate', changedate FROM termin
    UNION ALL SELECT 'mitarbeiter', 'changedate', changedate FROM mitarbeiter
    UNION ALL SELECT 'rezept', 'datum', datum FROM rezept
    UNION ALL SELECT 'rezept', 'behandlungsbeginn', behandlungsbeginn FROM rezept
    UNION ALL SELECT 'rezept', 'zuz_datum', zuz_datum FROM rezept
    UNION ALL SELECT 'rezept', 'changedate', changedate FROM rezept
    UNION ALL SELECT 'rechnung', 'datum', datum FROM rechnung
    UNION ALL SELECT 'rechnung', 'von', von FROM rechnung
    UNION ALL SELECT 'rechnung', 'bis', bis FROM rechnung
    UNION ALL SELECT 'rechnung', 'faelligkeitsdatum', faelligkeitsdatum FROM rechnung
    UNION ALL SELECT 'rechnung', 'mahndatum_1', mahndatum_1 FROM rechnung
    UNION ALL SELECT 'rechnung', 'mahndatum_2', mahndatum_2 FROM rechnung
    UNION ALL SELECT 'rechnung', 'mahndatum_3', mahndatum_3 FROM rechnung
    UNION ALL SELECT 'rechnung', 'eingangsdatum', eingangsdatum FROM rechnung
    UNION ALL SELECT 'rechnung', 'changedate', changedate FROM rechnung
    UNION ALL SELECT 'rechnzeile', 'von', von FROM rechnzeile
    UNION ALL SELECT 'rechnzeile', 'bis', bis FROM rechnzeile
    UNION ALL SELECT 'rechnzeile', 'rez_datum', rez_datum FROM rechnzeile
)
SELECT
    table_name,
    column_name,
    count(days.table_name) FILTER (day IS NULL) AS null_rows,
    count(*) FILTER (day = 0) AS zero_rows,
    count(*) FILTER (day <> 0 AND day < 70000) AS early_rows,
    count(*) FILTER (day > 81737) AS future_rows,
    count(*) FILTER (day BETWEEN 70000 AND 81737) AS plausible_rows,
    DATE '1801-01-01' + min(day) FILTER (day BETWEEN 70000 AND 81737) AS first_date,
    DATE '1801-01-01' + max(day) FILTER (day BETWEEN 70000 AND 81737) AS last_date
FROM audited LEFT JOIN days USING (table_name, column_name)
GROUP BY table_name, column_name
