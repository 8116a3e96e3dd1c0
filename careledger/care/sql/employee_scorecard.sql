-- DuckDB maps case letter by letter, so the one German letter that becomes two is replaced first.
WITH calendar AS (
    SELECT
        upper(replace(trim(mit_kurzname, ' '), 'ß', 'SS')) AS employee_short,
        count(ausgefallen) AS n,
        count(*) FILTER (ausgefallen <> 0) AS missed,
        sum(brutto::DECIMAL(10, 4)) FILTER (ausgefallen = 0) AS value
    FROM termin
    GROUP BY 1
),
staff AS (
    SELECT upper(replace(trim(kurzname, ' '), 'ß', 'SS')) AS employee_short, max(nr) AS employee_id
    FROM mitarbeiter
    GROUP BY 1
)
SELECT
    employee_short,
    employee_id,
    coalesce(n, 0) AS booked,
    coalesce(missed, 0) AS cancelled,
    missed / nullif(n, 0) AS cancellation_rate,
    coalesce(value, 0)::DECIMAL(20, 4) AS gross_value,
    rank() OVER (ORDER BY coalesce(value, 0) DESC) AS revenue_rank
FROM calendar FULL JOIN staff USING (employee_short)
WHERE employee_short <> ''
