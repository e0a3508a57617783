-- uses: accuracy_log
SELECT * EXCLUDE (numbers),
       numbers[1] AS nb, numbers[2] AS sgd, numbers[3] AS pac, numbers[4] AS mbk
FROM accuracy_log
