-- uses: score_stream as points, newest_version as versions, predicted_categories
SELECT batch_id, id, nb, sgd, pac, mbk FROM predicted_categories
