-- uses: features_by_window as drift_inputs, stability_terms
SELECT feature, bin AS level_name, expected_share, actual_share, psi_contribution
FROM stability_terms
WHERE kind = 'categorical'
