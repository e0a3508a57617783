-- uses: checked
SELECT source, line_id, record_no, batch_id, reason
FROM checked
WHERE source IN ('train', 'score') AND reason IS NOT NULL
UNION ALL
SELECT source, line_id, -1, batch_id, 'broken_line' FROM lines WHERE envelope IS NULL
