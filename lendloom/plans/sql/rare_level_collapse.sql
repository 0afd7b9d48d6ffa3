-- uses: feature_values
SELECT *, if(n_fit >= 500, level_name, '__rare__') AS bin_label
FROM (
    SELECT
        feature,
        coalesce(level, '__missing__') AS level_name,
        count(*) FILTER (split = 'fit') AS n_fit,
        count(*) FILTER (split <> 'fit') AS n_later
    FROM feature_values
    WHERE kind = 'categorical'
    GROUP BY ALL
)
