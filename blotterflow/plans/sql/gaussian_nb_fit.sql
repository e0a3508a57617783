-- uses: labelled as points, whole_trial as trials, trial_bayes
SELECT class_code, feature, n_rows, prior, mean, variance FROM trial_bayes
