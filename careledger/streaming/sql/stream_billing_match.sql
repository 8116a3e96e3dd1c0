SELECT DISTINCT
    r.change_id AS receipt_change_id,
    i.change_id AS invoice_change_id,
    r.nr AS receipt_id,
    i.id AS invoice_id,
    i.nummer AS invoice_number,
    trunc((epoch_us(i.changed_at) - epoch_us(r.changed_at)) / 1000000)::BIGINT AS lag_seconds
FROM rezept_changes r JOIN rechnung_changes i ON i.nummer = r.rec_nummer
WHERE r.op <> 'D' AND i.op = 'I' AND i.nummer <> ''
    AND abs(epoch_us(i.changed_at) - epoch_us(r.changed_at)) <= 86400000000
