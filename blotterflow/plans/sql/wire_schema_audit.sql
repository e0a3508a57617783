-- uses: members
WITH fields AS (
    SELECT source, line_id, record_no, unnest(range(len(json_keys(record)))) AS place,
           unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM members
    WHERE json_type(record) = 'OBJECT'
), last_values AS (
    SELECT source, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(kind) END AS json_type
    FROM fields
    QUALIFY place = max(place) OVER (PARTITION BY source, line_id, record_no, field_name)
), declared AS (
    SELECT source, 'feature' || n AS field_name, if(n < width - 2, 'string', 'number') AS expected
    FROM (VALUES ('train', 9), ('score', 7)) layouts(source, width), range(width) places(n)
)
SELECT source, field_name, json_type, count(*) AS n_records,
       expected IS NOT NULL AND json_type IN (expected, 'null') AS fits_schema
FROM last_values LEFT JOIN declared USING (source, field_name)
GROUP BY ALL
