-- uses: unlabelled as points, newest_version as versions, scores, categories
SELECT id, batch_id,
       (row_number() OVER (PARTITION BY row_id ORDER BY score DESC, code))::INT AS place,
       category, odds / sum(odds) OVER (PARTITION BY row_id) AS probability
FROM (
    SELECT *, exp(score - max(score) OVER (PARTITION BY row_id)) AS odds
    FROM scores
    WHERE model_name = 'nb'
)
JOIN points USING (row_id)
JOIN categories ON class_code = code
QUALIFY place <= 3
