-- uses: stored_points as points, newest_version as versions, winners
WITH nearest AS (SELECT *, code AS cluster_no FROM winners WHERE model_name = 'mbk')
SELECT id, batch_id, cluster_no, category
FROM nearest
LEFT JOIN (
    SELECT cluster_no, label AS class_code
    FROM nearest
    WHERE source = 'labelled'
    GROUP BY cluster_no, label
    QUALIFY row_number() OVER (PARTITION BY cluster_no ORDER BY count(*) DESC, label) = 1
) USING (cluster_no)
LEFT JOIN categories USING (class_code)
WHERE source = 'unlabelled'
