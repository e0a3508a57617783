SELECT * FROM (
    SELECT 'labelled' AS source, batch_id,
           unnest(['category', 'district', 'weekday']) AS vocabulary,
           unnest([category, district, weekday]) AS term
    FROM labelled_records
    UNION ALL
    SELECT 'unlabelled', batch_id, unnest(['district', 'weekday']), unnest([district, weekday])
    FROM unlabelled_records
)
WHERE term IS NOT NULL
