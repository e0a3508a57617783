-- uses: train_stream as points, newest_version as versions, winners
SELECT batch_id, count(DISTINCT row_id) AS n_records,
       avg((code = label)::INT) FILTER (model_name = 'nb') AS nb,
       avg((code = label)::INT) FILTER (model_name = 'sgd') AS sgd,
       avg((code = label)::INT) FILTER (model_name = 'pac') AS pac,
       avg((code = label)::INT) FILTER (model_name = 'mbk') AS mbk
FROM winners
GROUP BY batch_id
