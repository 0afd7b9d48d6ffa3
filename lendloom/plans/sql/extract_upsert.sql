-- uses: loaded_records
WITH winners AS (
    SELECT record['id']::BIGINT AS id, file_id, record
    FROM loaded_records JOIN extract_manifest USING (file_id)
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, file_id DESC, line_no DESC
    )
)
SELECT
    id, 'kept' AS change_kind, NULL::BIGINT AS file_id, loan_status, issue_d, funded_amnt,
    total_rec_prncp
FROM raw_loans ANTI JOIN winners USING (id)
UNION ALL
SELECT
    id, if(id IN (SELECT id FROM raw_loans), 'updated', 'inserted'), file_id, record['loan_status'],
    record['issue_d'], record['funded_amnt']::DOUBLE, record['total_rec_prncp']::DOUBLE
FROM winners
