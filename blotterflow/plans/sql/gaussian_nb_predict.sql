-- uses: unlabelled as points, newest_version as versions, winners
SELECT id, batch_id, code AS class_code, predicted AS category, score
FROM winners
WHERE model_name = 'nb'
