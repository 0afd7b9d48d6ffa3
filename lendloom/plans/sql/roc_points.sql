-- uses: model_scores as score_rows, score_steps
SELECT
    grp AS model, p AS threshold, n_bad, n_good, n_bad / all_bad AS tpr, n_good / all_good AS fpr,
    n_bad / (n_bad + n_good) AS flagged_bad_rate
FROM score_steps
WHERE grp <> 'baseline'
