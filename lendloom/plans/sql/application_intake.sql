-- uses: request_members
WITH judged AS (
    SELECT *, coalesce(CASE
        WHEN in_extra THEN form NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
        WHEN key = 'extra' THEN form = 'OBJECT'
        WHEN key = 'term_months' THEN number > 0 AND number = floor(number)
        WHEN form = 'NULL' THEN true
        WHEN key IN ('fico_range_low', 'fico_range_high') THEN number BETWEEN 300 AND 850
        WHEN takes_number THEN number IS NOT NULL
        WHEN takes_text THEN form = 'VARCHAR'
        ELSE true
    END, false) AS fits
    FROM request_members
), fields AS (
    SELECT
        request_id,
        list(if(in_extra, 'extra', key)) FILTER (NOT fits) AS misfits,
        max(number) FILTER (key = 'loan_amnt' AND NOT in_extra) AS amount,
        max(number) FILTER (key = 'annual_inc' AND NOT in_extra) AS income,
        max(number) FILTER (key = 'term_months' AND NOT in_extra) AS term
    FROM judged
    GROUP BY request_id
), verdicts AS (
    SELECT *, if(is_object, list_sort(list_distinct(list_concat(
        misfits, [if(amount > 0, NULL, 'loan_amnt'), if(income > 0, NULL, 'annual_inc')]
    ))), ['body']) AS errors
    FROM (
        SELECT DISTINCT
            request_id, json_type(if(json_valid(body), body, 'null')) = 'OBJECT' AS is_object
        FROM score_requests
    ) LEFT JOIN fields USING (request_id)
)
SELECT
    request_id,
    len(errors) = 0 AS is_valid,
    errors,
    if(is_valid, amount, NULL) AS loan_amnt,
    if(is_valid, income, NULL) AS annual_inc,
    if(is_valid, coalesce(term, 36), NULL)::BIGINT AS term_months
FROM verdicts
