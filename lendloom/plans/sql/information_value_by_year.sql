-- uses: information_value
WITH bins AS (
    SELECT feature, vintage_year, count(*) AS n, sum(is_charged_off) AS bad
    FROM binned_values
    GROUP BY feature, vintage_year, bin_label
), shares AS (
    SELECT
        *,
        (bad + 1 / 2) / (sum(bad) OVER y + count(*) OVER y / 2) AS b,
        (n - bad + 1 / 2) / (sum(n - bad) OVER y + count(*) OVER y / 2) AS g
    FROM bins
    WINDOW y AS (PARTITION BY feature, vintage_year)
)
SELECT
    feature, vintage_year, sum(n)::BIGINT AS n_loans, count(*)::INTEGER AS n_bins,
    sum((g - b) * ln(g / b)) AS iv, any_value(fitted.iv) AS fit_iv
FROM shares JOIN information_value AS fitted USING (feature)
WHERE selected
GROUP BY feature, vintage_year
