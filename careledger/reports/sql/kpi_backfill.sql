-- The ratio is rounded in whole numbers, so that an exact half goes away from zero.
WITH held AS (
    SELECT
        t.nr AS id,
        if(t.datum >= 70000, DATE '1801-01-01' + t.datum, NULL) AS day,
        t.brutto::DECIMAL(10, 4) AS value
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr
    WHERE t.ausgefallen = 0
),
daily AS (
    SELECT day, count(id) AS ids, sum((value * 10000)::BIGINT) AS ticks FROM held GROUP BY day
),
calendar AS (
    SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-10-15', INTERVAL 1 DAY))::DATE AS as_of
),
periods AS (
    SELECT
        as_of,
        coalesce(sum(ids) FILTER (date_diff('month', day, as_of) = 2), 0) AS n,
        sum(ids) FILTER (date_diff('month', day, as_of) = 3) AS n0,
        sum(ticks) FILTER (date_diff('month', day, as_of) = 2) AS v,
        sum(ticks) FILTER (date_diff('month', day, as_of) = 3) AS v0
    FROM calendar LEFT JOIN daily ON dayofmonth(day) <= dayofmonth(as_of)
    GROUP BY as_of
)
SELECT
    as_of,
    n::BIGINT AS appointments,
    sign(n) * sign(n0) * ((abs(n) * 200 + abs(n0)) // nullif(2 * abs(n0), 0)) / 100 - 1 AS appointments_growth,
    (v::BIGINT * 0.0001)::DECIMAL(20, 4) AS gross_value,
    sign(v) * sign(v0) * ((abs(v) * 200 + abs(v0)) // nullif(2 * abs(v0), 0)) / 100 - 1 AS value_growth
FROM periods
