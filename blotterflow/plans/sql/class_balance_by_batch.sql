-- uses: labelled, categories
SELECT batch_id, class_code, category, count(*) FILTER (label = class_code) AS n_rows,
       n_rows / count(*) AS share,
       (sum(n_rows) OVER (PARTITION BY class_code ORDER BY batch_id))::BIGINT AS n_so_far
FROM labelled, categories
GROUP BY batch_id, class_code, category
