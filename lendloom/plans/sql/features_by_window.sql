-- uses: feature_values
SELECT feature, kind, if(split = 'test', split, NULL) AS period, number, level FROM feature_values
