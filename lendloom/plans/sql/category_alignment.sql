-- uses: feature_values
WITH codes AS (
    SELECT feature, level, (rank() OVER (PARTITION BY feature ORDER BY level) - 1)::INTEGER AS code
    FROM feature_values
    WHERE split = 'fit' AND level IS NOT NULL
    GROUP BY feature, level
)
SELECT
    id,
    split,
    max(code) FILTER (feature = 'grade') AS grade_code,
    max(code) FILTER (feature = 'sub_grade') AS sub_grade_code,
    max(code) FILTER (feature = 'initial_list_status') AS initial_list_status_code,
    max(code) FILTER (feature = 'application_type') AS application_type_code,
    max(code) FILTER (feature = 'disbursement_method') AS disbursement_method_code,
    max(code) FILTER (feature = 'purpose') AS purpose_code,
    max(code) FILTER (feature = 'home_ownership') AS home_ownership_code,
    max(code) FILTER (feature = 'verification_status') AS verification_status_code,
    max(code) FILTER (feature = 'verification_status_joint') AS verification_status_joint_code,
    (count(level) - count(code))::INTEGER AS n_unseen
FROM feature_values LEFT JOIN codes USING (feature, level)
GROUP BY id, split
