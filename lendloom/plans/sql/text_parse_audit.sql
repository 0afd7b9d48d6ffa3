-- uses: dated_loans
SELECT column_name, raw_value, count(*) AS n_loans, count(*) FILTER (resolved) AS n_resolved
FROM dated_loans UNPIVOT (
    raw_value FOR column_name
    IN (issue_d, earliest_cr_line, sec_app_earliest_cr_line, term, emp_length)
)
WHERE NOT CASE column_name
    WHEN 'term' THEN regexp_matches(raw_value, '[0-9]')
    WHEN 'emp_length' THEN regexp_full_match(raw_value, '(< )?1 year|([2-9]|10\+) years')
    ELSE regexp_full_match(
        raw_value, ' *(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4} *'
    )
END
GROUP BY column_name, raw_value
