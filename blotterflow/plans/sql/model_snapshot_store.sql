-- uses: newest_version
WITH parameters AS (
    SELECT version_id, 'nb' AS model_name, class_code AS code,
           unnest(['n_rows', 'mean', 'variance', 'smoothing']) AS parameter,
           unnest([[n_rows::DOUBLE], means, variances, [smoothing]]) AS amounts
    FROM saved_bayes
    UNION ALL
    SELECT version_id, model_name, class_code,
           unnest(['weight', 'intercept']), unnest([weights, [intercept]])
    FROM saved_linear
    UNION ALL
    SELECT version_id, 'mbk', cluster_no,
           unnest(['n_rows', 'centre']), unnest([[n_rows::DOUBLE], centre])
    FROM saved_centres
)
SELECT version_id, model_name, code, parameter,
       unnest(if(len(amounts) = 1, ['all'],
                 ['weekday', 'district', 'x', 'y', 'hour', 'month', 'year'])) AS feature,
       unnest(amounts) AS amount
FROM parameters JOIN newest_version USING (version_id)
