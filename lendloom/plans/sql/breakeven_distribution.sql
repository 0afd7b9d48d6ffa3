-- uses: priced_loans
SELECT
    count(*) AS n_loans,
    min(breakeven_p) AS breakeven_min,
    quantile_cont(breakeven_p, 0.05) AS breakeven_p05,
    median(breakeven_p) AS breakeven_median,
    quantile_cont(breakeven_p, 0.95) AS breakeven_p95,
    max(breakeven_p) AS breakeven_max,
    count(*) FILTER (interest_if_paid = 0) AS n_zero_interest,
    avg((interest_if_paid = 0)::INTEGER) AS share_zero_interest
FROM priced_loans
