-- uses: modelled_loans
SELECT
    *,
    1 - (total_rec_prncp + recoveries - collection_recovery_fee) / funded_amnt AS shortfall,
    if(isfinite(shortfall), least(greatest(shortfall, 0), 1), 1) AS loss
FROM modelled_loans
WHERE is_charged_off = 1 AND funded_amnt > 0 AND isfinite(funded_amnt)
