-- uses: dated_loans
SELECT
    vintage_year,
    term_months,
    count(*) AS n_issued,
    count(*) FILTER (resolved) AS n_resolved,
    count(*) FILTER (resolved AND matured) AS n_matured,
    avg(is_charged_off) FILTER (resolved) AS resolved_default_rate,
    avg(is_charged_off) FILTER (resolved AND matured) AS matured_default_rate,
    avg(is_charged_off) FILTER (resolved AND NOT matured) AS unmatured_default_rate
FROM dated_loans
WHERE scheduled_end_date IS NOT NULL
GROUP BY vintage_year, term_months
