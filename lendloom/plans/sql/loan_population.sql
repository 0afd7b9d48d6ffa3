-- uses: modelled_loans
SELECT
    id, issue_date, term_months, first_credit_date, is_charged_off, issue_date AS vintage_month,
    vintage_year, quarter(issue_date)::INTEGER AS vintage_quarter, credit_history_months,
    scheduled_end_date, split
FROM modelled_loans
