-- uses: terms
SELECT vocabulary, term,
       (row_number() OVER (PARTITION BY vocabulary ORDER BY term) - 1)::INT AS code,
       count(*) AS n_rows
FROM terms
WHERE source = 'labelled'
GROUP BY vocabulary, term
