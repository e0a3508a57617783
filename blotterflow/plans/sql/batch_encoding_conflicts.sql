-- uses: labelled, categories
SELECT category, code, count(DISTINCT batch_id) AS n_batches, count(*) AS n_rows,
       count(*) OVER (PARTITION BY category) AS n_codes_of_category,
       count(*) OVER (PARTITION BY code) AS n_categories_of_code
FROM (
    SELECT batch_id, category,
           (dense_rank() OVER (PARTITION BY batch_id ORDER BY category) - 1)::INT AS code
    FROM labelled JOIN categories ON class_code = label
)
GROUP BY category, code
