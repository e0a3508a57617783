-- uses: wire_records
SELECT line_id, record_no, batch_id,
       occurred_at, category, description, weekday, district, resolution, address, x, y
FROM wire_records
WHERE source = 'train' AND is_well_formed
