-- uses: terms
SELECT vocabulary, term, code, NULL::BIGINT AS first_batch_id FROM vocabularies
UNION ALL
SELECT vocabulary, term,
       ((SELECT count(*) FROM vocabularies v WHERE v.vocabulary = terms.vocabulary) - 1
           + row_number() OVER (PARTITION BY vocabulary ORDER BY min(batch_id), term))::INT,
       min(batch_id)
FROM terms ANTI JOIN vocabularies USING (vocabulary, term)
WHERE source = 'labelled'
GROUP BY vocabulary, term
