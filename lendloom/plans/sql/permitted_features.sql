SELECT
    column_name,
    category,
    count(*) OVER (PARTITION BY category) AS n_in_category,
    category IN ('ORIGINATION', 'DERIVED') AND column_name NOT IN (
        'term', 'emp_length', 'fico_range_low', 'fico_range_high', 'earliest_cr_line',
        'sec_app_earliest_cr_line'
    ) AS permitted,
    permitted AND column_name NOT IN ('grade', 'sub_grade', 'int_rate') AS permitted_without_grade,
    CASE WHEN permitted THEN if(value_type = 'string', 'categorical', 'numeric') END AS kind
FROM (
    SELECT column_name, category, value_type FROM column_contract
    UNION ALL
    SELECT unnest([
        'term_months', 'credit_history_months', 'emp_length_years', 'fico', 'loan_to_income',
        'installment_to_income', 'revol_util_calc', 'is_thin_file', 'has_derogatory'
    ]), 'DERIVED', 'double'
)
