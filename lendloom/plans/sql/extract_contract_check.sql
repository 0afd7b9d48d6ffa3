-- uses: split_lines
SELECT
    file_id,
    len(names)::INTEGER AS n_columns,
    list_sort(list_distinct([name FOR name IN names IF NOT list_contains(reviewed, name)]))
        AS unreviewed,
    list_sort([name FOR name IN reviewed IF NOT list_contains(names, name)]) AS missing,
    list_sort(names) = list_sort(reviewed) AS passed
FROM (
    SELECT
        file_id,
        coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
        (SELECT list(column_name) FROM column_contract) AS reviewed
    FROM split_lines
    GROUP BY file_id
)
