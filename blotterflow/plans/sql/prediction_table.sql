-- uses: unlabelled as points, newest_version as versions, predicted_categories
SELECT id, batch_id, nb, sgd, pac, mbk FROM predicted_categories
