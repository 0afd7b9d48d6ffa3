-- uses: model_metrics, priced_loans
WITH earnings AS (
    SELECT model, count(*) AS n_approved, sum(profit) AS profit
    FROM (SELECT *, p_champion AS champion, p_challenger AS challenger FROM priced_loans)
        UNPIVOT (p FOR model IN (champion, challenger))
    WHERE p < breakeven_p
    GROUP BY model
), results AS (
    SELECT model, auc, brier, coalesce(n_approved, 0) AS n_approved, coalesce(profit, 0) AS profit
    FROM model_metrics LEFT JOIN earnings USING (model)
    WHERE model IN ('champion', 'challenger')
)
SELECT
    *,
    (SELECT auc FROM results WHERE model = 'champion') - auc AS auc_cost,
    100 * (1 - profit / (SELECT nullif(profit, 0) FROM results WHERE model = 'champion'))
        AS profit_cost_percent
FROM results
