-- uses: feature_values
SELECT * FROM feature_values WHERE split = 'fit'
