-- uses: features_by_window as drift_inputs, stability_index
SELECT feature, kind, psi, verdict, count(*) OVER (PARTITION BY verdict) AS n_with_verdict
FROM stability_index
