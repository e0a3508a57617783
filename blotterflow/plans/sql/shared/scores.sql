-- Every row of "points" scored for every class of every saved model in "versions".
SELECT row_id, version_id, 'nb' AS model_name, class_code AS code,
       ln(prior) - list_sum([
           ln(2 * pi() * (variances[j] + smoothing))
               + (f[j] - means[j]) ^ 2 / (variances[j] + smoothing)
           FOR j IN range(1, 8)
       ]) / 2 AS score
FROM points, (
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY version_id) AS prior
    FROM saved_bayes JOIN versions USING (version_id)
    WHERE n_rows > 0
)
UNION ALL
SELECT row_id, version_id, model_name, class_code, list_dot_product(weights, f) + intercept
FROM points, saved_linear JOIN versions USING (version_id)
UNION ALL
SELECT row_id, version_id, 'mbk', cluster_no, -(list_distance(centre, f) ^ 2)
FROM points, saved_centres JOIN versions USING (version_id)
