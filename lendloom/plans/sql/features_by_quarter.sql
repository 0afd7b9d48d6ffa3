-- uses: feature_values
SELECT feature, kind, if(split = 'test', vintage, NULL) AS period, number, level FROM feature_values
