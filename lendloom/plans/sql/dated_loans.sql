SELECT
    *,
    try_strptime(nullif(regexp_extract(issue_d, '^ *([A-Za-z]{3}-[0-9]{4}) *$', 1), ''), '%b-%Y')
        ::DATE AS issue_date,
    try_strptime(
        nullif(regexp_extract(earliest_cr_line, '^ *([A-Za-z]{3}-[0-9]{4}) *$', 1), ''), '%b-%Y'
    )::DATE AS first_credit_date,
    try_cast(regexp_extract(term, '[0-9]+') AS INTEGER) AS term_months,
    year(issue_date)::INTEGER AS vintage_year,
    (issue_date + to_months(term_months))::DATE AS scheduled_end_date,
    regexp_replace(loan_status, '^Does not meet the credit policy\. Status:', '') AS ending,
    coalesce(ending IN ('Fully Paid', 'Charged Off'), false) AS resolved,
    coalesce(scheduled_end_date <= DATE '2019-03-01', false) AS matured,
    coalesce(ending = 'Charged Off', false)::INTEGER AS is_charged_off
FROM raw_loans
