-- uses: application_intake
-- One row per valid request and model feature: the value that is scored, and if it was supplied.
WITH given AS (
    SELECT request_id, key, content, number
    FROM (
        SELECT request_id, key, content, number, in_extra::INTEGER AS priority
        FROM request_members
        WHERE form <> 'NULL' AND (in_extra OR takes_number OR takes_text)
        UNION ALL SELECT request_id, 'term_months', '36', 36, -1 FROM application_intake
    )
    QUALIFY priority = max(priority) OVER (PARTITION BY request_id, key)
), derived AS (
    SELECT
        request_id,
        max(content) FILTER (key = 'emp_length') AS employment,
        CASE
            WHEN employment = '< 1 year' THEN 0.5
            WHEN regexp_full_match(employment, '1 year|([2-9]|10\+) years')
                THEN regexp_extract(employment, '[0-9]+')::DOUBLE
        END AS emp_length_years,
        max(number) FILTER (key = 'fico_range_low') AS low,
        coalesce((low + max(number) FILTER (key = 'fico_range_high')) / 2, low + 2) AS fico,
        max(number) FILTER (key = 'loan_amnt')
            / max(number) FILTER (key = 'annual_inc' AND number > 0) AS loan_to_income,
        100 * max(number) FILTER (key = 'revol_bal')
            / max(number) FILTER (key = 'total_rev_hi_lim' AND number > 0) AS revol_util_calc,
        (max(number) FILTER (key = 'credit_history_months') < 36)::DOUBLE AS is_thin_file,
        (sum(coalesce(number, 0)) FILTER (key IN (
            'delinq_2yrs', 'pub_rec', 'pub_rec_bankruptcies', 'tax_liens',
            'collections_12_mths_ex_med'
        )) > 0)::DOUBLE AS has_derogatory
    FROM given
    GROUP BY request_id
), supplied AS (
    SELECT * FROM (
        SELECT request_id, key AS feature, content, number, 0 AS priority FROM given
        UNION ALL
        SELECT request_id, feature, NULL, number, 1
        FROM derived UNPIVOT INCLUDE NULLS (number FOR feature IN (
            emp_length_years, fico, loan_to_income, revol_util_calc, is_thin_file, has_derogatory
        ))
        WHERE number IS NOT NULL OR feature = 'emp_length_years' AND employment IS NOT NULL
    )
    QUALIFY priority = max(priority) OVER (PARTITION BY request_id, feature)
)
SELECT
    request_id AS id,
    feature,
    kind,
    priority IS NOT NULL AS is_supplied,
    CASE WHEN kind = 'numeric' THEN if(is_supplied, supplied.number, default_number) END AS number,
    known_levels[list_position(known_levels, if(is_supplied, content, default_level))] AS level
FROM (
    SELECT request_id, unnest((SELECT list(feature) FROM model_features)) AS feature
    FROM application_intake
    WHERE is_valid
)
JOIN model_features USING (feature)
LEFT JOIN supplied USING (request_id, feature)
