-- uses: winners
SELECT row_id, line_id, record_no, id, batch_id, f, version_id,
       any_value(predicted) FILTER (model_name = 'nb') AS nb,
       any_value(predicted) FILTER (model_name = 'sgd') AS sgd,
       any_value(predicted) FILTER (model_name = 'pac') AS pac,
       any_value(predicted) FILTER (model_name = 'mbk') AS mbk
FROM winners
GROUP BY ALL
