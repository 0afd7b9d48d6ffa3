-- uses: request_values as model_inputs, matched_bins
SELECT
    id AS request_id,
    (row_number() OVER (PARTITION BY id ORDER BY lost DESC, card_rank))::INTEGER AS reason_rank,
    feature,
    label AS bin_label,
    lost AS points_lost
FROM (SELECT *, round_even(points_lost, 2) AS lost FROM matched_bins)
WHERE lost > 0
QUALIFY reason_rank <= 4
