-- uses: unlabelled as points, newest_version as versions, predicted_categories
SELECT batch_id, count(*) AS n_rows,
       count(*) FILTER (nb = sgd) AS n_nb_sgd,
       count(*) FILTER (nb = pac) AS n_nb_pac,
       count(*) FILTER (sgd = pac) AS n_sgd_pac,
       count(*) FILTER (list_unique([nb, sgd, pac]) = 1) AS n_all,
       count(*) FILTER (list_unique([nb, sgd, pac]) = 3) AS n_none
FROM predicted_categories
GROUP BY batch_id
