-- uses: monitored_values as drift_inputs, stability_index
SELECT period AS vintage, psi, verdict FROM stability_index WHERE feature = '(score)'
