-- uses: dated_loans
SELECT
    *,
    vintage_year || 'Q' || quarter(issue_date) AS vintage,
    date_diff('month', first_credit_date, issue_date)::INTEGER AS credit_history_months,
    CASE
        WHEN issue_date >= DATE '2015-01-01' THEN 'test'
        WHEN issue_date + INTERVAL 12 MONTH
            > max(issue_date) FILTER (issue_date < DATE '2015-01-01') OVER () THEN 'calibrate'
        ELSE 'fit'
    END AS split
FROM dated_loans
WHERE resolved AND matured
