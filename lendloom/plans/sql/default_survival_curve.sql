-- uses: dated_loans
WITH exits AS (
    SELECT
        term_months,
        greatest(0, date_diff('month', issue_date, try_strptime(
            nullif(regexp_extract(last_pymnt_d, '^ *([A-Za-z]{3}-[0-9]{4}) *$', 1), ''), '%b-%Y'
        )::DATE))::INTEGER AS duration_months,
        count(*) FILTER (is_charged_off = 1) AS n_defaults,
        count(*) FILTER (is_charged_off = 0) AS n_censored
    FROM dated_loans
    WHERE loan_status IS NOT NULL AND scheduled_end_date IS NOT NULL
    GROUP BY ALL
), exposed AS (
    SELECT
        term_months,
        duration_months,
        sum(n_defaults + n_censored) OVER (PARTITION BY term_months ORDER BY duration_months DESC)
            ::BIGINT AS n_at_risk,
        n_defaults,
        n_censored
    FROM exits
)
SELECT
    *,
    product(1 - n_defaults / n_at_risk) OVER (PARTITION BY term_months ORDER BY duration_months)
        AS survival
FROM exposed
