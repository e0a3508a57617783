-- uses: wire_records
-- The records of both tables and both streams, with their time if it is readable.
SELECT *, CASE WHEN regexp_full_match(occurred_at,
                        ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d{1,6})?)?)? *')
                    AND ltrim(occurred_at) NOT LIKE '0000%'
               THEN try_cast(trim(occurred_at) AS TIMESTAMP) END AS occurred_ts
FROM (
    SELECT 'labelled' AS source, true AS is_well_formed, * FROM labelled_records
    UNION ALL BY NAME
    SELECT 'unlabelled' AS source, true AS is_well_formed, * FROM unlabelled_records
    UNION ALL BY NAME
    SELECT * EXCLUDE (record, member_key) FROM wire_records
)
