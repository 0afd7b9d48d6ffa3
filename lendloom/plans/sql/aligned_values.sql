-- uses: feature_values
SELECT cell.* REPLACE (if(list_contains(known_levels, level), level, NULL) AS level)
FROM feature_values AS cell JOIN model_features USING (feature)
