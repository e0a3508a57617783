-- uses: labelled
SELECT *, (exponent, priors) AS trial, 10.0 ^ exponent AS share, priors = 'uniform' AS is_uniform,
       bucket >= 20 AS is_learned, bucket < 20 AS is_tested
FROM labelled, unnest([-9, -6, -4, -2]) e(exponent), unnest(['empirical', 'uniform']) p(priors)
