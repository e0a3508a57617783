-- uses: labelled as points, newest_version as versions, winners
SELECT cluster_no, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(squares), 0) AS inertia,
       count(label)::INT AS n_categories, first(category ORDER BY n DESC, label) AS top_category,
       max(n) / sum(n) AS purity
FROM saved_centres
JOIN versions USING (version_id)
LEFT JOIN (
    SELECT code AS cluster_no, label, count(*) AS n, sum(-score) AS squares
    FROM winners
    WHERE model_name = 'mbk'
    GROUP BY ALL
) USING (cluster_no)
LEFT JOIN categories ON class_code = label
GROUP BY cluster_no
