-- uses: score_steps
WITH ranking AS (
    SELECT
        grp,
        sum(bad * (all_good - n_good + good / 2) / (all_bad * all_good)) AS auc,
        max(n_bad / all_bad - n_good / all_good) AS ks,
        sum(bad / all_bad * n_bad / (n_bad + n_good)) FILTER (all_good > 0) AS average_precision
    FROM score_steps
    GROUP BY grp
), pricing AS (
    SELECT
        grp,
        count(*) AS n,
        avg((p - y) ^ 2) AS brier,
        avg(-ln(abs(1 - y - least(greatest(p, 1e-7), 1 - 1e-7)))) AS log_loss,
        avg(p) AS mean_predicted,
        avg(y) AS observed_rate
    FROM score_rows
    GROUP BY grp
)
SELECT * FROM ranking JOIN pricing USING (grp)
