-- uses: encoding_trials as trials, trial_results, categories
SELECT * EXCLUDE (n_correct),
       if(n_predicted = 0, 0, n_correct / n_predicted) AS precision,
       if(support = 0, 0, n_correct / support) AS recall,
       if(n_predicted + support = 0, 0, 2 * n_correct / (n_predicted + support)) AS f1
FROM (
    SELECT class_code, category,
           count(*) FILTER (label = class_code) AS support,
           count(*) FILTER (code = class_code) AS n_predicted,
           count(*) FILTER (label = class_code AND code = class_code) AS n_correct
    FROM categories LEFT JOIN trial_results ON trial = 'fixed' AND is_tested
    GROUP BY ALL
)
