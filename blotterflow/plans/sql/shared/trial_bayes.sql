-- Naive Bayes fitted on the rows of "trials" that are marked is_learned, for each trial apart.
WITH cells AS (
    SELECT trial, share, is_uniform, label, unnest(range(1, 8)) AS j,
           unnest(feature_names) AS feature, unnest(f) AS value
    FROM trials
    WHERE is_learned
), largest AS (
    SELECT trial, max(variance) AS largest, max(n) AS n_learned
    FROM (SELECT trial, j, var_pop(value) AS variance, count(*) AS n FROM cells GROUP BY ALL)
    GROUP BY ALL
)
SELECT trial, label AS class_code, j, feature, count(*) AS n_rows,
       if(is_uniform, 1, count(*) / n_learned) AS prior, avg(value) AS mean,
       var_pop(value) + greatest(share * largest, 1e-12) AS variance
FROM cells JOIN largest USING (trial)
GROUP BY trial, label, j, feature, share, is_uniform, largest, n_learned
