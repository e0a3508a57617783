-- uses: labelled, unlabelled as points, newest_version as versions, winners
SELECT class_code, category,
       coalesce(sum(share) FILTER (mix = 'labelled'), 0) AS labelled_share,
       coalesce(sum(share) FILTER (mix = 'nb'), 0) AS nb_share,
       coalesce(sum(share) FILTER (mix = 'sgd'), 0) AS sgd_share,
       coalesce(sum(share) FILTER (mix = 'pac'), 0) AS pac_share
FROM categories
LEFT JOIN (
    SELECT mix, class_code, count(*) / sum(count(*)) OVER (PARTITION BY mix) AS share
    FROM (
        SELECT 'labelled' AS mix, label AS class_code FROM labelled
        UNION ALL
        SELECT model_name, code FROM winners
    )
    GROUP BY mix, class_code
) USING (class_code)
GROUP BY ALL
