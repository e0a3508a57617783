-- uses: unlabelled as points, committed_versions as versions, winners
WITH aged AS (SELECT * FROM winners JOIN versions USING (version_id))
SELECT newer.id, newer.batch_id, model_name,
       older.predicted AS old_category, newer.predicted AS new_category
FROM aged newer JOIN aged older USING (row_id, model_name)
WHERE newer.age = 1 AND older.age = 2 AND newer.code <> older.code
