-- uses: extract_verify, extract_contract_check, extract_bad_records
SELECT file_id, line_no, map(names, [nullif(field, '') FOR field IN fields]) AS record
FROM delivered_records
WHERE file_id IN (
    SELECT file_id FROM extract_verify WHERE status = 'ok'
    INTERSECT SELECT file_id FROM extract_contract_check WHERE passed
    EXCEPT SELECT file_id FROM extract_bad_records
)
