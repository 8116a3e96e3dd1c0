WITH sized AS (
    SELECT count(DISTINCT pat_name) AS profile_size, count(*) AS lines
    FROM rechnzeile
    WHERE pat_name <> ''
    GROUP BY
        year(DATE '1801-01-01' + pat_geburtsdatum), nullif(pat_status, ''), nullif(kas_ik, ''), nullif(dia_diagnose, '')
)
SELECT
    profile_size,
    count(*) AS profiles,
    sum(lines)::BIGINT AS line_rows,
    sum(sum(lines)) OVER (ORDER BY profile_size) / sum(sum(lines)) OVER () AS cumulative_share
FROM sized
GROUP BY profile_size
