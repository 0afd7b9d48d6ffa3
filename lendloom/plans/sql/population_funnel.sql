-- uses: dated_loans
SELECT
    *,
    lag(n_loans) OVER stages - n_loans AS n_removed,
    n_loans / nullif(lag(n_loans) OVER stages, 0) AS share_of_previous
FROM (
    SELECT 'raw' AS stage, 1 AS stage_no, count(*) AS n_loans FROM dated_loans
    UNION ALL SELECT 'resolved', 2, count(*) FROM dated_loans WHERE resolved
    UNION ALL SELECT 'matured', 3, count(*) FROM dated_loans WHERE resolved AND matured
    UNION ALL SELECT 'charged_off', 4, count(*)
    FROM dated_loans WHERE matured AND is_charged_off = 1
)
WINDOW stages AS (ORDER BY stage_no)
