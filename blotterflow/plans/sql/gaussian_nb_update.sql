-- uses: labelled, newest_version
WITH parts AS (
    SELECT class_code, n_rows AS n, unnest(means) AS m, unnest(variances) AS v,
           unnest(['weekday', 'district', 'x', 'y', 'hour', 'month', 'year']) AS feature
    FROM saved_bayes JOIN newest_version USING (version_id)
    WHERE n_rows > 0
    UNION ALL
    SELECT label, 1, unnest(f), 0, unnest(feature_names) FROM labelled
), centred AS (
    SELECT *, sum(n) OVER everything AS total,
           sum(n * m) OVER everything / sum(n) OVER everything AS pooled_mean,
           sum(n * m) OVER own_class / sum(n) OVER own_class AS class_mean
    FROM parts
    WINDOW everything AS (PARTITION BY feature), own_class AS (PARTITION BY feature, class_code)
), pooled AS (
    SELECT sum(n * (v + (m - pooled_mean) ^ 2)) / sum(n) AS variance FROM centred GROUP BY feature
)
SELECT class_code, feature, sum(n)::BIGINT AS n_rows, sum(n) / any_value(total) AS prior,
       any_value(class_mean) AS mean,
       sum(n * (v + (m - class_mean) ^ 2)) / sum(n)
           + (SELECT greatest(1e-4 * max(variance), 1e-12) FROM pooled) AS variance
FROM centred
GROUP BY class_code, feature
