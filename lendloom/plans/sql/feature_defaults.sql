-- uses: feature_values
SELECT
    feature, kind, count(number) + count(level) AS n_known, median(number) AS default_number,
    first(level ORDER BY n_alike DESC, level) AS default_level
FROM (
    SELECT *, count(level) OVER (PARTITION BY feature, level) AS n_alike
    FROM feature_values
    WHERE split = 'fit'
)
GROUP BY feature, kind
