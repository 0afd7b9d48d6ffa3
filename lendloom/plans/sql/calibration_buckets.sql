-- uses: model_scores
WITH ranked AS (
    SELECT grp, unnest(range(21)) * (len(sorted) - 1) AS twentieths, sorted
    FROM (SELECT grp, list(p ORDER BY p) AS sorted FROM model_scores GROUP BY grp)
), quantiles AS (
    SELECT
        grp,
        sorted[twentieths // 20 + 1] AS low,
        low + (coalesce(sorted[twentieths // 20 + 2], low) - low) * (twentieths % 20 / 20) AS edge
    FROM ranked
), bucketed AS (
    SELECT grp, p, y, len([edge FOR edge IN edges IF edge < p]) AS bucket
    FROM model_scores
    JOIN (SELECT grp, list(DISTINCT edge ORDER BY edge)[2:] AS edges FROM quantiles GROUP BY grp)
        USING (grp)
)
SELECT
    grp AS model, (row_number() OVER (PARTITION BY grp ORDER BY bucket))::INTEGER AS bucket_no,
    count(*) AS n_loans, avg(p) AS predicted, avg(y) AS observed
FROM bucketed
WHERE grp <> 'baseline'
GROUP BY grp, bucket
