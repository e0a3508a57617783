-- uses: train_stream
SELECT *, 1e-4 AS share, false AS is_uniform,
       batch_id < trial AS is_learned, batch_id = trial AS is_tested
FROM train_stream JOIN (SELECT DISTINCT batch_id AS trial FROM train_stream) ON batch_id <= trial
