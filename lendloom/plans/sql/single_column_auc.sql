-- uses: column_scores as score_rows, score_quality
SELECT
    column_name, greatest(auc, 1 - auc) AS auc_alone,
    n / (SELECT count(*) FROM modelled_loans) AS non_null_share, reason
FROM column_contract JOIN score_quality ON grp = column_name
WHERE n >= 1000 AND auc IS NOT NULL AND column_name IN (
    'recoveries', 'collection_recovery_fee', 'last_fico_range_high', 'last_fico_range_low',
    'total_rec_prncp', 'out_prncp', 'total_pymnt', 'last_pymnt_amnt', 'debt_settlement_flag'
)
