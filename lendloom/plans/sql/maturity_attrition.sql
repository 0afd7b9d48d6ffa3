-- uses: dated_loans
SELECT
    vintage_year,
    count(*) FILTER (matured) AS n_kept,
    count(*) FILTER (NOT matured) AS n_dropped,
    count(*) AS n_total,
    100 * n_kept / n_total AS kept_percent
FROM dated_loans
WHERE resolved AND issue_date IS NOT NULL
GROUP BY vintage_year
