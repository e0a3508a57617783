-- uses: scores, categories
SELECT points.*, best.* EXCLUDE (row_id), coalesce(category, code::VARCHAR) AS predicted
FROM (
    SELECT row_id, version_id, model_name, min((-score, code))[2] AS code, max(score) AS score
    FROM scores
    GROUP BY ALL
) best
JOIN points USING (row_id)
LEFT JOIN categories ON class_code = code
