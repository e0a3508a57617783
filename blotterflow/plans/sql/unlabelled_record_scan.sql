-- uses: wire_records
SELECT line_id, record_no, batch_id, id, occurred_at, weekday, district, address, x, y
FROM wire_records
WHERE source = 'score' AND is_well_formed
