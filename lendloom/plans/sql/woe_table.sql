-- uses: binned_values
WITH bins AS (
    SELECT
        feature, bin_label, count(*) AS n_loans, count(*) FILTER (is_charged_off = 1) AS n_bad,
        count(*) FILTER (is_charged_off = 0) AS n_good, avg(is_charged_off) AS bad_rate
    FROM binned_values
    WHERE split = 'fit'
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        (n_bad + 1 / 2) / (sum(n_bad) OVER f + count(*) OVER f / 2) AS dist_bad,
        (n_good + 1 / 2) / (sum(n_good) OVER f + count(*) OVER f / 2) AS dist_good
    FROM bins
    WINDOW f AS (PARTITION BY feature)
)
SELECT *, ln(dist_good / dist_bad) AS woe, (dist_good - dist_bad) * woe AS iv FROM shares
