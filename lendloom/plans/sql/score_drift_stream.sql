-- uses: logged_by_quarter as drift_inputs, stability_index
SELECT period AS score_quarter, n_values AS n_scores, psi, verdict FROM stability_index
