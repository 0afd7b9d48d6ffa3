-- uses: aligned_values as model_inputs, stored_model_scores
SELECT id, split, p_trees, p_calibrated, p_scorecard, points
FROM stored_model_scores JOIN modelled_loans USING (id)
