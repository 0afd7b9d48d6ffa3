-- uses: raw_cells
SELECT
    column_name,
    category,
    sum(if(content IS NULL, n, 0))::BIGINT AS n_missing,
    n_missing / sum(n) AS missing_share,
    count(content) AS n_distinct,
    max(if(content IS NULL, 0, n)) AS top_count,
    CASE
        WHEN n_distinct = 0 THEN 'empty'
        WHEN n_distinct = 1 THEN 'constant'
        WHEN top_count = 1 THEN 'all_distinct'
        ELSE 'varying'
    END AS shape
FROM (SELECT column_name, category, content, count(*) AS n FROM raw_cells GROUP BY ALL)
GROUP BY column_name, category
