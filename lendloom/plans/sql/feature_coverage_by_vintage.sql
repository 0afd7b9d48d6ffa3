-- uses: feature_values
SELECT
    *,
    n_known / n_loans AS known_share,
    min(if(n_known > 0, vintage_year, NULL)) OVER (PARTITION BY feature) AS first_known_year
FROM (
    SELECT feature, vintage_year, count(*) AS n_loans, count(number) + count(level) AS n_known
    FROM feature_values
    GROUP BY ALL
)
