SELECT
    loan_id, update_id, make_timestamp(epoch_us(updated_at)) AS updated_at, loan_status,
    last_pymnt_d, out_prncp, total_rec_prncp, recoveries, collection_recovery_fee,
    count(DISTINCT update_id) OVER (PARTITION BY loan_id) AS n_updates
FROM loan_updates
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_id ORDER BY loan_updates.updated_at DESC, update_id DESC
)
