SELECT * FROM drift_inputs WHERE period IS NULL
