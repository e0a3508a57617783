-- uses: labelled
SELECT record_id, batch_id, label, weekday, district, x, y, hour, month, year FROM labelled
