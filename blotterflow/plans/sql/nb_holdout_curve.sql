-- uses: curve_trials as trials, trial_results
SELECT trial AS batch_id, count(*) FILTER (is_learned) AS n_learned,
       count(*) FILTER (is_tested) AS n_holdout, avg((code = label)::INT) AS accuracy
FROM trial_results
GROUP BY trial
