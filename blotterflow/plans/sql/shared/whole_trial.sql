SELECT *, 0 AS trial, 1e-4 AS share, false AS is_uniform, true AS is_learned FROM points
