-- uses: loaded_records
SELECT
    file_id,
    line_no,
    record['id']::BIGINT AS id,
    record['issue_d'] AS issue_d,
    record['term'] AS term,
    record['loan_status'] AS loan_status,
    record['emp_title'] AS emp_title,
    record['loan_desc'] AS loan_desc,
    record['funded_amnt']::DOUBLE AS funded_amnt,
    record['annual_inc']::DOUBLE AS annual_inc,
    record['open_acc']::BIGINT AS open_acc,
    list_count(map_values(record))::INTEGER AS n_filled
FROM loaded_records
