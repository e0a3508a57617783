-- uses: setting_trials as trials, trial_results
SELECT exponent, priors, coalesce(sum(n), 0)::BIGINT AS n_holdout,
       sum(n_correct) / sum(n) AS accuracy, avg(n_correct / n) AS balanced_accuracy,
       row_number() OVER (ORDER BY accuracy DESC, exponent, priors) = 1 AS is_best
FROM unnest([-9, -6, -4, -2]) e(exponent)
CROSS JOIN unnest(['empirical', 'uniform']) p(priors)
LEFT JOIN (
    SELECT exponent, priors, count(*) AS n, count(*) FILTER (code = label) AS n_correct
    FROM trial_results
    WHERE is_tested
    GROUP BY exponent, priors, label
) USING (exponent, priors)
GROUP BY exponent, priors
