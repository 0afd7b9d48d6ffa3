-- uses: champion_by_quarter as drift_inputs, stability_index
SELECT period AS vintage, n_values AS n_loans, psi, verdict FROM stability_index
