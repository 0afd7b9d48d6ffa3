-- For each group and distinct score of score_rows: its loans, and those at or above it.
SELECT
    *,
    sum(bad) OVER downwards::BIGINT AS n_bad,
    sum(good) OVER downwards::BIGINT AS n_good,
    nullif(sum(bad) OVER (PARTITION BY grp), 0) AS all_bad,
    nullif(sum(good) OVER (PARTITION BY grp), 0) AS all_good
FROM (SELECT grp, p, sum(y) AS bad, sum(1 - y) AS good FROM score_rows GROUP BY ALL)
WINDOW downwards AS (PARTITION BY grp ORDER BY p DESC)
