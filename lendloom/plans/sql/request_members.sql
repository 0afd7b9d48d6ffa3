-- The last value of each key of each body, and of each key of its extra object.
WITH bodies AS (
    SELECT DISTINCT request_id, if(json_valid(body), body, 'null') AS body FROM score_requests
), outer_members AS (
    SELECT request_id, false AS in_extra, member.key, arg_max(member.value, member.id) AS value
    FROM bodies, json_each(body) AS member
    WHERE json_type(body) = 'OBJECT'
    GROUP BY request_id, member.key
), members AS (
    SELECT * FROM outer_members
    UNION ALL
    SELECT request_id, true, member.key, arg_max(member.value, member.id)
    FROM (SELECT request_id, value AS extra FROM outer_members WHERE key = 'extra'),
        json_each(extra) AS member
    WHERE json_type(extra) = 'OBJECT'
    GROUP BY request_id, member.key
)
SELECT
    request_id,
    in_extra,
    key,
    coalesce(json_type(value), 'NULL') AS form,
    value ->> '$' AS content,
    if(
        regexp_full_match(content, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(content AS DOUBLE)),
        try_cast(content AS DOUBLE),
        NULL
    ) AS number,
    key IN (
        'loan_amnt', 'annual_inc', 'term_months', 'int_rate', 'dti', 'fico_range_low',
        'fico_range_high', 'revol_util', 'revol_bal', 'open_acc', 'total_acc', 'delinq_2yrs',
        'pub_rec', 'inq_last_6mths', 'credit_history_months'
    ) AS takes_number,
    key IN (
        'emp_length', 'home_ownership', 'purpose', 'grade', 'sub_grade', 'verification_status'
    ) AS takes_text
FROM members
