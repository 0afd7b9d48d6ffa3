-- uses: modelled_loans, raw_cells, permitted_features
WITH derived AS (
    SELECT
        id,
        term_months::DOUBLE AS term_months,
        credit_history_months::DOUBLE AS credit_history_months,
        CASE
            WHEN emp_length = '< 1 year' THEN 0.5
            WHEN regexp_full_match(emp_length, '1 year|([2-9]|10\+) years')
                THEN regexp_extract(emp_length, '[0-9]+')::DOUBLE
        END AS emp_length_years,
        (fico_range_low + fico_range_high) / 2 AS fico,
        if(annual_inc > 0 AND isfinite(annual_inc), loan_amnt / annual_inc, NULL) AS loan_to_income,
        if(annual_inc > 0 AND isfinite(annual_inc), 12 * installment / annual_inc, NULL)
            AS installment_to_income,
        if(total_rev_hi_lim > 0 AND isfinite(total_rev_hi_lim),
            100 * revol_bal / total_rev_hi_lim, NULL) AS revol_util_calc,
        (credit_history_months < 36)::DOUBLE AS is_thin_file,
        coalesce(list_sum([
            delinq_2yrs, pub_rec, pub_rec_bankruptcies, tax_liens, collections_12_mths_ex_med
        ]) > 0, false)::DOUBLE AS has_derogatory
    FROM modelled_loans
), cells AS (
    SELECT id, column_name AS feature, kind, number, if(kind = 'numeric', NULL, content) AS level
    FROM raw_cells JOIN permitted_features USING (column_name)
    WHERE permitted
    UNION ALL
    SELECT id, feature, 'numeric', if(isfinite(number), number, NULL), NULL
    FROM derived UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (id))))
)
SELECT cells.*, split, vintage, vintage_year, is_charged_off
FROM cells JOIN modelled_loans USING (id)
