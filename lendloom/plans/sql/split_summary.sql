-- uses: modelled_loans
SELECT
    split, count(*) AS n_loans, min(issue_date) AS first_issue, max(issue_date) AS last_issue,
    avg(is_charged_off) AS default_rate
FROM (
    SELECT split, issue_date, is_charged_off FROM modelled_loans
    UNION ALL SELECT 'train', issue_date, is_charged_off FROM modelled_loans WHERE split <> 'test'
)
GROUP BY split
