-- uses: matched_bins
WITH RECURSIVE tree_nodes AS (
    SELECT tree_no, node_no, node.*
    FROM (
        SELECT tree_no, unnest(range(len(nodes))) AS node_no, unnest(nodes) AS node FROM model_trees
    )
), walk AS (
    SELECT id, unnest((SELECT list(tree_no) FROM model_trees)) AS tree_no, 0 AS node_no
    FROM (SELECT DISTINCT id FROM model_inputs)
    UNION ALL
    SELECT id, tree_no, if(
        coalesce(number <= threshold, list_contains(left_levels, level), missing_left),
        left_node,
        right_node
    )
    FROM walk JOIN tree_nodes USING (tree_no, node_no) JOIN model_inputs USING (id, feature)
), sums AS (
    SELECT id, (SELECT model_card FROM model_card) AS card, leaves, coalesce(weights, 0) AS weights
    FROM (
        SELECT id, sum(leaf_value ORDER BY tree_no) AS leaves
        FROM walk JOIN tree_nodes USING (tree_no, node_no)
        GROUP BY id
    ) LEFT JOIN (
        SELECT id, sum(log_odds ORDER BY card_rank) AS weights FROM matched_bins GROUP BY id
    ) USING (id)
), raw AS (
    SELECT
        id,
        card.calibration_x AS xs,
        card.calibration_y AS ys,
        1 / (1 + exp(-card.tree_base - leaves)) AS p_trees,
        1 / (1 + exp(-card.card_intercept - weights)) AS p_scorecard,
        least(greatest(p_scorecard, 0.000001), 0.999999) AS limited
    FROM sums
)
SELECT
    id,
    p_trees,
    CASE k
        WHEN 0 THEN ys[1]
        WHEN len(xs) THEN ys[k]
        ELSE ys[k] + (ys[k + 1] - ys[k]) * (p_trees - xs[k]) / (xs[k + 1] - xs[k])
    END AS p_calibrated,
    p_scorecard,
    600 + 20 * log2((1 - limited) / (10 * limited)) AS points
FROM (SELECT *, len([x FOR x IN xs IF x <= p_trees]) AS k FROM raw)
