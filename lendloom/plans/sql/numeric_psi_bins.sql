-- uses: features_by_window as drift_inputs, stability_terms
SELECT
    feature, try_cast(bin AS INTEGER) AS bin_no, edges[bin_no - 1] AS bin_low,
    edges[bin_no] AS bin_high, expected_share, actual_share, psi_contribution
FROM stability_terms JOIN inner_deciles USING (feature)
WHERE bin IS NOT NULL AND len(edges) > 0 AND least(n_baseline, n_values) >= 100
