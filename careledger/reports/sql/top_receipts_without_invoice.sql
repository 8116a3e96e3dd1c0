SELECT
    r.nr AS receipt_id,
    r.mit_kurzname AS receipt_employee_short,
    DATE '1801-01-01' + max(t.datum) AS last_appointment_date,
    max(r.soll) AS treatments_on_receipt,
    max(r.termine) AS appointments_on_receipt
FROM rezept r LEFT JOIN termin t ON t.rez_nr = r.nr AND t.datum >= 70000
WHERE coalesce(r.rec_nummer, '') = '' AND r.mit_kurzname <> ''
GROUP BY r.nr, r.mit_kurzname
ORDER BY appointments_on_receipt / nullif(treatments_on_receipt, 0) DESC NULLS LAST
