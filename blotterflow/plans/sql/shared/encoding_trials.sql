-- uses: labelled
WITH sorted AS (
    SELECT vocabulary, code, row_number() OVER (PARTITION BY vocabulary ORDER BY term) - 1 AS place
    FROM vocabularies
)
SELECT labelled.* REPLACE (if(trial = 'fixed', f, [w.place::DOUBLE, d.place] || f[3:]) AS f),
       trial, 1e-4 AS share, false AS is_uniform,
       bucket >= 20 AS is_learned, bucket < 20 AS is_tested
FROM labelled
JOIN sorted w ON w.vocabulary = 'weekday' AND w.code = weekday
JOIN sorted d ON d.vocabulary = 'district' AND d.code = district,
unnest(['fixed', 'sorted']) t(trial)
