-- uses: saved_model_report
SELECT batch_id, model_name, unnest(['micro', 'macro', 'weighted']) AS average,
       unnest([accuracy, avg(precision), weighted_avg(precision, support)]) AS precision,
       unnest([accuracy, avg(recall), accuracy]) AS recall,
       unnest([accuracy, avg(f1), weighted_avg(f1, support)]) AS f1,
       sum(support)::BIGINT AS support
FROM saved_model_report
JOIN (SELECT batch_id, model_name, avg((code = label)::INT) AS accuracy FROM winners GROUP BY ALL)
USING (batch_id, model_name)
GROUP BY batch_id, model_name, accuracy
