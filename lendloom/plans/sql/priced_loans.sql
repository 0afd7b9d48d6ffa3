-- uses: scored_loans, lgd_estimate
SELECT
    *,
    funded_amnt AS exposure,
    greatest(installment * term_months - exposure, 0) AS interest_if_paid,
    lgd * exposure AS loss_if_default,
    if(interest_if_paid + loss_if_default > 0,
        interest_if_paid / (interest_if_paid + loss_if_default), 0) AS breakeven_p,
    (1 - p_champion) * interest_if_paid - p_champion * loss_if_default AS expected_value,
    p_champion < breakeven_p AS approved,
    if(is_charged_off = 1, -loss_if_default, interest_if_paid) AS profit
FROM (SELECT *, (SELECT lgd_mean FROM lgd_estimate) AS lgd FROM scored_loans)
WHERE split = 'test' AND isfinite(funded_amnt) AND isfinite(installment) AND lgd IS NOT NULL
