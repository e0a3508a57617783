-- uses: lines
SELECT source, line_id, batch_id,
       unnest(range(len(json_keys(envelope))))::INT AS record_no,
       unnest(json_keys(envelope)) AS member_key,
       unnest(json_extract(envelope, '$.*')) AS record
FROM lines
WHERE envelope IS NOT NULL
