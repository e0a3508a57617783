-- uses: trial_bayes
-- The rows of "trials", with the prediction of their trial's model where they are marked is_tested.
SELECT trials.*, code
FROM trials
LEFT JOIN (
    SELECT trial, row_id, min((-score, class_code))[2] AS code
    FROM (
        SELECT trial, row_id, class_code,
               ln(prior) - sum(ln(2 * pi() * variance) + (f[j] - mean) ^ 2 / variance) / 2 AS score
        FROM trials JOIN trial_bayes USING (trial)
        WHERE is_tested
        GROUP BY trial, row_id, class_code, prior
    )
    GROUP BY ALL
) USING (trial, row_id)
