-- uses: delivered_records
SELECT
    *,
    CASE
        WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') AND try_cast(field AS BIGINT) IS NOT NULL
            THEN 'whole'
        WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(field AS DOUBLE)) THEN 'decimal'
        ELSE 'text'
    END AS form
FROM (
    SELECT
        file_id, line_no, unnest(names) AS column_name, unnest(fields) AS field,
        unnest(range(len(names))) AS field_no
    FROM delivered_records
    WHERE len(fields) = len(names)
)
WHERE field <> ''
