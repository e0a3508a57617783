-- uses: terms
SELECT source, vocabulary, term, count(*) AS n_rows,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM terms ANTI JOIN vocabularies USING (vocabulary, term)
GROUP BY ALL
