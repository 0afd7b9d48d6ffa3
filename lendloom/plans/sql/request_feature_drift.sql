-- uses: requests_against_training as drift_inputs, stability_index
SELECT feature, n_supplied, defaulted_share, psi, coalesce(verdict, 'insufficient data') AS verdict
FROM (
    SELECT
        feature, count(*) FILTER (is_supplied) AS n_supplied,
        avg((NOT is_supplied)::INTEGER) AS defaulted_share
    FROM request_values
    GROUP BY feature
) LEFT JOIN stability_index USING (feature)
