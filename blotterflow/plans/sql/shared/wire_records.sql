-- uses: members
SELECT * EXCLUDE (x, y), try_cast(x AS DOUBLE) AS x, try_cast(y AS DOUBLE) AS y,
       json_type(record) = 'OBJECT'
           AND coalesce(json_type(x), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
           AND coalesce(json_type(y), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
           AS is_well_formed
FROM (
    SELECT *, record ->> 'feature0' AS occurred_at, record ->> 'feature1' AS category,
           record ->> 'feature2' AS description, record ->> 'feature3' AS weekday,
           record ->> 'feature4' AS district, record ->> 'feature5' AS resolution,
           record ->> 'feature6' AS address, record -> 'feature7' AS x, record -> 'feature8' AS y
    FROM members WHERE source = 'train'
    UNION ALL BY NAME
    SELECT *, record ->> 'feature0' AS id, record ->> 'feature1' AS occurred_at,
           record ->> 'feature2' AS weekday, record ->> 'feature3' AS district,
           record ->> 'feature4' AS address, record -> 'feature5' AS x, record -> 'feature6' AS y
    FROM members WHERE source = 'score'
)
