-- uses: segment_scores as score_rows, score_quality
SELECT
    grp[1] AS segment_by, grp[2] AS segment, grp[3] AS model, n AS n_loans,
    observed_rate AS default_rate, mean_predicted, brier, auc
FROM score_quality
