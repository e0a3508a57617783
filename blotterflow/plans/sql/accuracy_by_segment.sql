-- uses: labelled as points, newest_version as versions, winners
WITH cells AS (
    SELECT feature, coalesce(term, value::INT::VARCHAR) AS segment, label, model_name,
           count(*) AS n, count(*) FILTER (guess = label) AS n_correct
    FROM (
        SELECT label, model_name, code AS guess,
               unnest(feature_names) AS feature, unnest(f) AS value
        FROM winners
    )
    LEFT JOIN vocabularies ON vocabulary = feature AND code = value
    WHERE feature NOT IN ('x', 'y')
    GROUP BY ALL
)
SELECT feature, segment, (sum(n) FILTER (model_name = 'nb'))::BIGINT AS n_rows,
       sum(n_correct) FILTER (model_name = 'nb') / n_rows AS nb,
       sum(n_correct) FILTER (model_name = 'sgd') / n_rows AS sgd,
       sum(n_correct) FILTER (model_name = 'pac') / n_rows AS pac,
       max(n) / n_rows AS baseline
FROM cells
GROUP BY feature, segment
