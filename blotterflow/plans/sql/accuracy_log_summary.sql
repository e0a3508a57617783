-- uses: accuracy_log
SELECT batch_size, model_name, count(DISTINCT run_id) AS n_runs, count(*) AS n_lines,
       avg(accuracy) AS mean_accuracy, max(accuracy) AS best_accuracy,
       avg(accuracy) FILTER (is_final) AS mean_final
FROM (
    SELECT *, unnest(['nb', 'sgd', 'pac', 'mbk']) AS model_name, unnest(numbers) AS accuracy,
           line_no = max(line_no) OVER (PARTITION BY batch_size, run_id) AS is_final
    FROM accuracy_log
    WHERE is_valid AND batch_size IS NOT NULL
)
GROUP BY ALL
