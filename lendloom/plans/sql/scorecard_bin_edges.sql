-- uses: fit_values as decile_inputs, inner_deciles
WITH bins AS (
    SELECT
        feature, bin_no::INTEGER AS bin_no, edges[bin_no - 1] AS bin_low, edges[bin_no] AS bin_high
    FROM (SELECT *, unnest(range(1, len(edges) + 2)) AS bin_no FROM inner_deciles)
    WHERE len(edges) > 0
)
SELECT
    bins.*,
    count(*) FILTER (
        number > coalesce(bin_low, '-inf'::DOUBLE) AND number <= coalesce(bin_high, 'inf'::DOUBLE)
    ) AS n_loans
FROM bins JOIN decile_inputs USING (feature)
GROUP BY ALL
