-- uses: aligned_values, request_values
SELECT feature, kind, NULL::VARCHAR AS period, number, level
FROM aligned_values
WHERE split <> 'test'
UNION ALL SELECT feature, kind, 'requests', number, level FROM request_values WHERE is_supplied
