-- uses: train_stream
SELECT upto AS batch_id, feature, count(*) AS n_rows, avg(value) AS mean,
       stddev_pop(value) AS deviation, min(value) AS minimum, max(value) AS maximum
FROM (SELECT batch_id, unnest(feature_names) AS feature, unnest(f) AS value FROM train_stream) cells
JOIN (SELECT DISTINCT batch_id AS upto FROM train_stream) ON cells.batch_id <= upto
GROUP BY upto, feature
