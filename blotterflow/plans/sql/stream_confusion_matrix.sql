-- uses: labelled as points, newest_version as versions, winners
SELECT model_name, category AS actual, predicted, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, category) AS share
FROM winners JOIN categories ON class_code = label
WHERE model_name <> 'mbk'
GROUP BY model_name, category, predicted
