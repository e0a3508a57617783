SELECT *, CASE WHEN json_valid(payload) AND ltrim(payload, e' \t\r\n') LIKE '{%'
               THEN payload::JSON END AS envelope
FROM (SELECT 'train' AS source, * FROM train_lines UNION ALL SELECT 'score', * FROM score_lines)
