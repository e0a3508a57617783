-- uses: unlabelled as points, newest_version as versions, winners
SELECT id, batch_id, code AS cluster_no, sqrt(-score) AS distance
FROM winners
WHERE model_name = 'mbk'
