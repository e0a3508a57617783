-- uses: labelled
SELECT *, 1e-4 AS share, false AS is_uniform,
       bucket >= 20 AS is_learned, bucket < 20 AND batch_id = trial AS is_tested
FROM labelled JOIN (SELECT DISTINCT batch_id AS trial FROM labelled) ON batch_id <= trial
