-- uses: encoding_trials as trials, trial_results
SELECT encoding, count(label) AS n_holdout, count(*) FILTER (code = label) AS n_correct,
       n_correct / nullif(n_holdout, 0) AS accuracy
FROM unnest(['fixed', 'sorted']) e(encoding)
LEFT JOIN trial_results ON trial = encoding AND is_tested
GROUP BY encoding
