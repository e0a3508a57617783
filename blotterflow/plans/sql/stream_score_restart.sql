-- uses: score_stream as points, newest_version as versions, winners
SELECT batch_id, model_name, predicted AS category, count(*) AS n_records FROM winners GROUP BY ALL
