-- The stored scorecard's bin for each value of model_inputs that has one.
SELECT
    id, feature, card_rank, label, coefficient * weight AS log_odds,
    20 / ln(2) * (coefficient * weight - lowest) AS points_lost
FROM model_inputs JOIN (
    SELECT *, min(coefficient * weight) OVER (PARTITION BY feature) AS lowest
    FROM (SELECT * EXCLUDE (bins), unnest(bins, recursive := true) FROM model_scorecard)
) USING (feature)
WHERE CASE
    WHEN kind = 'categorical' THEN label IN (coalesce(level, '__missing__'), '__rare__')
    WHEN number IS NULL THEN label = '__missing__'
    ELSE coalesce(low, high) IS NOT NULL
        AND coalesce(number > low, true) AND coalesce(number <= high, true)
END
QUALIFY row_number() OVER (PARTITION BY id, feature ORDER BY label = '__rare__') = 1
