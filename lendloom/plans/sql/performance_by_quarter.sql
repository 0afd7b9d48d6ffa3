-- uses: quarter_scores as score_rows, score_quality
SELECT grp AS vintage, n AS n_loans, observed_rate AS default_rate, mean_predicted, auc
FROM score_quality
