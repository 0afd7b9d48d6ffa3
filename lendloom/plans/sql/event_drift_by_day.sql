-- uses: events_by_day as drift_inputs, stability_index
SELECT period AS event_day, feature, n_values, psi, verdict FROM stability_index
