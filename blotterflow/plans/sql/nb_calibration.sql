-- uses: labelled as points, newest_version as versions, scores
WITH best AS (
    SELECT row_id, min((-score, code))[2] AS code, 1 / sum(odds) AS probability
    FROM (
        SELECT *, exp(score - max(score) OVER (PARTITION BY row_id)) AS odds
        FROM scores
        WHERE model_name = 'nb'
    )
    GROUP BY row_id
)
SELECT 10 * least(floor(10 * probability), 9)::INT AS from_percent, count(*) AS n_rows,
       avg(probability) AS mean_probability, avg((code = label)::INT) AS accuracy
FROM best JOIN points USING (row_id)
GROUP BY from_percent
