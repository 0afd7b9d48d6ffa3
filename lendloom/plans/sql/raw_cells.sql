SELECT
    loan AS id,
    column_name,
    category,
    value_type,
    if(value_type = 'double', nullif((cell::DOUBLE + 0), 'NaN'::DOUBLE)::VARCHAR, cell) AS content,
    CASE WHEN value_type <> 'string' THEN if(isfinite(cell::DOUBLE), cell::DOUBLE, NULL) END
        AS number
FROM (SELECT id AS loan, COLUMNS(*)::VARCHAR FROM raw_loans)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loan)))) AS cells
JOIN column_contract USING (column_name)
