-- uses: adverse_action_reasons, stored_model_scores
WITH offers AS (
    SELECT
        request_id AS id,
        coalesce(quoted, loan_amnt * m / (1 - (1 + m) ^ (-term_months)), loan_amnt / term_months)
            AS payment,
        greatest(payment * term_months - loan_amnt, 0) AS interest,
        loan_amnt * (SELECT lgd FROM model_card) AS loss
    FROM application_intake JOIN (
        SELECT
            request_id,
            max(number) FILTER (in_extra AND key = 'installment' AND number <> 0) AS quoted,
            max(number) FILTER (NOT in_extra AND key = 'int_rate' AND number > 0) / 1200 AS m
        FROM request_members
        GROUP BY request_id
    ) USING (request_id)
), counts AS (
    SELECT
        id,
        (count(*) FILTER (is_supplied))::INTEGER AS fields_supplied,
        (count(*) FILTER (NOT is_supplied))::INTEGER AS fields_defaulted
    FROM model_inputs
    GROUP BY id
), cited AS (
    SELECT request_id AS id, list(feature ORDER BY reason_rank) AS features
    FROM adverse_action_reasons
    GROUP BY request_id
)
SELECT
    id AS request_id,
    round_even(p_calibrated, 6) AS probability_of_default,
    round_even(interest / (interest + loss), 6) AS breakeven_probability,
    round_even((1 - p_calibrated) * interest - p_calibrated * loss, 2) AS expected_value,
    if(p_calibrated < interest / (interest + loss), 'approve', 'decline') AS recommendation,
    round_even(points, 1) AS scorecard_points,
    fields_supplied,
    fields_defaulted,
    coalesce(features, []) AS reasons,
    (SELECT make_timestamp(epoch_us(trained_at)) FROM model_card) AS model_trained_at
FROM stored_model_scores JOIN offers USING (id) JOIN counts USING (id) LEFT JOIN cited USING (id)
