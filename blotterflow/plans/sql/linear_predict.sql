-- uses: unlabelled as points, newest_version as versions, winners
SELECT sgd.id, sgd.batch_id, sgd.code AS sgd_code, sgd.score AS sgd_score,
       pac.code AS pac_code, pac.score AS pac_score
FROM winners sgd JOIN winners pac USING (row_id)
WHERE sgd.model_name = 'sgd' AND pac.model_name = 'pac'
