-- uses: aligned_values as model_inputs, stored_model_scores
SELECT
    split,
    vintage,
    is_charged_off AS y,
    unnest(['champion', 'challenger']) AS model,
    unnest([p_calibrated, p_scorecard]) AS p,
    isfinite(funded_amnt) AND isfinite(installment) AS priced,
    greatest(installment * term_months - funded_amnt, 0) AS interest,
    funded_amnt * (SELECT lgd FROM model_card) AS loss
FROM stored_model_scores JOIN modelled_loans USING (id)
