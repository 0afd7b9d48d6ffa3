-- uses: application_intake
SELECT
    key AS field_name,
    coalesce(category, if(feature IS NULL, 'UNKNOWN', 'DERIVED')) AS category,
    feature IS NOT NULL AS is_feature,
    count(DISTINCT request_id) AS n_requests,
    count(DISTINCT caller_id) AS n_callers
FROM request_members
JOIN application_intake USING (request_id)
JOIN score_requests USING (request_id)
LEFT JOIN column_contract ON key = column_name
LEFT JOIN model_features ON key = feature
WHERE is_valid AND in_extra AND form <> 'NULL'
GROUP BY ALL
