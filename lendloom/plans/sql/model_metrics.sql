-- uses: model_scores as score_rows, score_quality
SELECT
    grp AS model, n, auc, 2 * auc - 1 AS gini, ks, average_precision, brier, log_loss,
    mean_predicted, observed_rate, mean_predicted - observed_rate AS calibration_error
FROM score_quality
