-- uses: profit_sweep, youden_threshold
WITH offered AS (
    SELECT
        unnest(['approve_all', 'expected_value', 'cut_050', 'youden', 'best_in_hindsight'])
            AS policy,
        unnest([
            NULL, NULL, 0.5::DOUBLE,
            (SELECT threshold FROM youden_threshold WHERE model = 'champion'),
            (SELECT threshold FROM profit_sweep WHERE is_best)
        ]) AS threshold,
        approved, p_champion, is_charged_off, profit, exposure
    FROM priced_loans
), books AS (
    SELECT
        policy,
        threshold,
        count(*) FILTER (lent) AS n_approved,
        n_approved / count(*) AS approval_rate,
        coalesce(avg(is_charged_off) FILTER (lent), 0) AS book_default_rate,
        sum(if(lent, profit, 0)) AS total_profit,
        total_profit / count(*) AS profit_per_application,
        sum(if(lent, exposure, 0)) AS capital_deployed
    FROM (
        SELECT
            *, if(policy = 'expected_value', approved, p_champion <= coalesce(threshold, 1)) AS lent
        FROM offered
    )
    GROUP BY policy, threshold
)
SELECT
    *,
    100 * (total_profit / nullif(max(total_profit) FILTER (policy = 'approve_all') OVER (), 0) - 1)
        AS lift_percent
FROM books
