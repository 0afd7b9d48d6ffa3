-- uses: delivered_fields
SELECT
    column_name,
    count(form) AS n_values,
    count(*) FILTER (form = 'whole') AS n_whole,
    count(*) FILTER (form = 'decimal') AS n_decimal,
    count(*) FILTER (form = 'text') AS n_text,
    CASE
        WHEN n_text > 0 OR n_values = 0 THEN 'string'
        WHEN n_decimal > 0 THEN 'double'
        ELSE 'bigint'
    END AS inferred_type,
    any_value(value_type) AS contract_type
FROM (SELECT DISTINCT unnest(fields) AS column_name FROM split_lines WHERE line_no = 1)
LEFT JOIN delivered_fields USING (column_name)
LEFT JOIN column_contract USING (column_name)
GROUP BY column_name
