-- uses: delivered_fields
WITH misfits AS (
    SELECT file_id, line_no, arg_min(column_name, field_no) AS column_name
    FROM delivered_fields JOIN column_contract USING (column_name)
    WHERE value_type = 'bigint' AND form <> 'whole' OR value_type = 'double' AND form = 'text'
    GROUP BY file_id, line_no
)
SELECT
    file_id,
    line_no,
    CASE
        WHEN fields IS NULL THEN 'open_quote'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN column_name IS NOT NULL THEN 'bad_number'
    END AS problem,
    len(fields)::INTEGER AS n_fields,
    column_name
FROM delivered_records LEFT JOIN misfits USING (file_id, line_no)
WHERE problem IS NOT NULL
