-- uses: profit_sweep
SELECT
    asked_cutoff, threshold, approval_rate, book_default_rate, total_profit,
    (SELECT coalesce(-sum(profit), 0) FROM priced_loans WHERE p_champion > threshold)
        AS gain_over_approve_all
FROM (SELECT *, unnest([0.123, 0.28, 0.5]::DOUBLE[]) AS asked_cutoff FROM profit_sweep)
QUALIFY 1 = row_number() OVER (
    PARTITION BY asked_cutoff ORDER BY abs(threshold - asked_cutoff), threshold
)
