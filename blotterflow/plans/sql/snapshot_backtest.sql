-- uses: labelled as points, committed_versions as versions, winners
SELECT version_id, model_name, count(label) AS n_rows, count(*) FILTER (code = label) AS n_correct,
       n_correct / nullif(n_rows, 0) AS accuracy,
       (row_number() OVER (ORDER BY n_correct DESC, version_id DESC, model_name))::INT AS place
FROM versions
CROSS JOIN unnest(['nb', 'sgd', 'pac']) m(model_name)
LEFT JOIN winners USING (version_id, model_name)
GROUP BY version_id, model_name
