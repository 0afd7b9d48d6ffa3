-- uses: model_comparison, score_psi_by_quarter as quarter_drift, gate_checks
SELECT * FROM gate_checks
