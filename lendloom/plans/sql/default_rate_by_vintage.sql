-- uses: modelled_loans
SELECT
    grain, vintage, count(*) AS n_loans, sum(is_charged_off)::BIGINT AS n_charged_off,
    avg(is_charged_off) AS default_rate
FROM (
    SELECT
        is_charged_off,
        unnest(['month', 'quarter', 'year', 'all']) AS grain,
        unnest([strftime(issue_date, '%Y-%m'), vintage, vintage_year::VARCHAR, 'all']) AS vintage
    FROM modelled_loans
)
GROUP BY grain, vintage
