-- uses: unlabelled
SELECT id, batch_id, weekday, district, x, y, hour, month, year FROM unlabelled
