WITH held AS (
    SELECT
        if(t.datum >= 70000, DATE '1801-01-01' + t.datum, NULL) AS day,
        nullif(t.mit_kurzname, '') AS employee,
        CASE r.art WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END AS payer
    FROM rezept r JOIN termin t ON t.rez_nr = r.nr
    WHERE t.ausgefallen = 0
),
reports (report, page, row_count) AS (
    VALUES
        ('appointments_month_to_date', 'overview', 1::BIGINT),
        ('sum_gross_value_appointments_current_month', 'overview', 1::BIGINT),
        ('sum_gross_value_open_appointments_without_invoice', 'overview', 1::BIGINT),
        ('number_and_value_of_new_receipts_current_month', 'overview', 1::BIGINT),
        ('appointment_gross_value_by_employee_by_month', 'practice',
            (SELECT count(DISTINCT row(last_day(day), employee)) FROM held)),
        ('average_appointment_gross_value_by_employee_by_month', 'practice',
            (SELECT count(DISTINCT row(employee)) FROM held WHERE day >= '2024-01-01')),
        ('appointment_type_share_per_month', 'practice',
            (SELECT count(DISTINCT row(last_day(day), payer)) FROM held)),
        ('appointments_per_month_per_employee', 'therapies',
            (SELECT count(DISTINCT row(last_day(day), employee)) FROM held)),
        ('appointments_full_month', 'therapies', 1::BIGINT),
        ('number_of_appointments_per_week_this_year', 'therapies',
            (SELECT count(DISTINCT row(employee, weekofyear(day))) FROM held WHERE day >= '2024-01-01')),
        ('average_days_between_appointments_per_employee', 'employees',
            (SELECT count(DISTINCT employee) FROM held)),
        ('top_receipts_without_invoice', 'billing',
            (SELECT count(DISTINCT row(nr, mit_kurzname)) FROM rezept
                WHERE coalesce(rec_nummer, '') = '' AND mit_kurzname <> ''))
)
SELECT * FROM reports
