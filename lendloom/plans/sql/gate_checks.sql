-- The four checks on the two rows of model_comparison and the quarters of quarter_drift.
WITH measures AS (
    SELECT
        check_name,
        max(measure) FILTER (model = 'champion') AS champion_value,
        max(measure) FILTER (model = 'challenger') AS challenger_value
    FROM (SELECT model, auc AS discrimination, brier AS calibration, profit FROM model_comparison)
        UNPIVOT INCLUDE NULLS (measure FOR check_name IN (discrimination, calibration, profit))
    GROUP BY check_name
    UNION ALL
    SELECT 'population stability', NULL, count(*) FROM quarter_drift WHERE verdict = 'shifted'
), checks AS (
    SELECT *, coalesce(CASE check_name
        WHEN 'discrimination' THEN challenger_value >= champion_value - 0.002
        WHEN 'calibration' THEN challenger_value <= champion_value + 0.0005
        WHEN 'profit' THEN challenger_value >= champion_value
        ELSE challenger_value = 0
    END, false) AS passed
    FROM measures
)
SELECT *, if(bool_and(passed) OVER (), 'PROMOTE', 'KEEP CHAMPION') AS decision FROM checks
