-- uses: model_scores as score_rows, score_steps
WITH best AS (
    SELECT grp, p AS threshold, n_bad / all_bad AS tpr, n_good / all_good AS fpr
    FROM score_steps
    WHERE n_bad * all_good > n_good * all_bad
    QUALIFY 1 = row_number() OVER (
        PARTITION BY grp ORDER BY n_bad * all_good - n_good * all_bad DESC, p DESC
    )
)
SELECT
    grp AS model, threshold, tpr, fpr, tpr - fpr AS youden_j,
    avg(coalesce(p <= threshold, true)::INTEGER) AS approval_rate
FROM score_rows LEFT JOIN best USING (grp)
WHERE grp <> 'baseline'
GROUP BY ALL
