-- uses: monitored_scores as score_rows, score_quality
SELECT
    model,
    auc,
    brier,
    sum(if(
        priced AND p < interest / if(interest + loss > 0, interest + loss, NULL),
        if(y = 1, -loss, interest),
        0
    )) AS profit
FROM monitored_loans JOIN score_quality ON grp = model
WHERE split = 'test'
GROUP BY ALL
