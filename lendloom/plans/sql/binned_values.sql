-- uses: fit_values as decile_inputs, inner_deciles, rare_level_collapse
SELECT
    cell.*,
    CASE
        WHEN kind = 'categorical' THEN pooled.bin_label
        WHEN number IS NOT NULL AND len(edges) > 0
            THEN (1 + len([edge FOR edge IN edges IF edge < number]))::VARCHAR
        ELSE '__missing__'
    END AS bin_label
FROM feature_values AS cell
LEFT JOIN inner_deciles USING (feature)
LEFT JOIN rare_level_collapse AS pooled
    ON pooled.feature = cell.feature AND level_name = coalesce(level, '__missing__')
