-- uses: modelled_loans, raw_cells
SELECT * FROM (
    SELECT
        column_name AS grp,
        if(value_type = 'string',
            dense_rank() OVER (PARTITION BY column_name ORDER BY content NULLS FIRST), number) AS p,
        is_charged_off AS y
    FROM raw_cells JOIN modelled_loans USING (id)
)
WHERE p IS NOT NULL
UNION ALL
SELECT column_name || ' is missing', (number IS NULL)::DOUBLE, is_charged_off
FROM raw_cells JOIN modelled_loans USING (id)
