-- The distinct deciles of each feature of decile_inputs, without the lowest and the highest.
WITH ranked AS (
    SELECT feature, unnest(range(11)) * (len(sorted) - 1) AS tenths, sorted
    FROM (
        SELECT feature, list(number ORDER BY number) AS sorted
        FROM decile_inputs
        WHERE number IS NOT NULL
        GROUP BY feature
    )
), deciles AS (
    SELECT
        feature,
        sorted[tenths // 10 + 1] AS low,
        low + (coalesce(sorted[tenths // 10 + 2], low) - low) * (tenths % 10 / 10) AS edge
    FROM ranked
)
SELECT feature, list(DISTINCT edge ORDER BY edge)[2:-2] AS edges FROM deciles GROUP BY feature
