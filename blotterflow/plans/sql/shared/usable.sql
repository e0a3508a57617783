-- uses: checked
SELECT *, [weekday, district, x, y, hour, month, year] AS f,
       ['weekday', 'district', 'x', 'y', 'hour', 'month', 'year'] AS feature_names
FROM checked
WHERE reason IS NULL
