-- uses: unlabelled as points, newest_version as versions, predicted_categories
SELECT id, batch_id, nb, sgd, pac, mbk
FROM predicted_categories
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, f DESC) = 1
