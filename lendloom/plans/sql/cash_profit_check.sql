-- uses: lgd_estimate
SELECT
    segment_by,
    segment,
    count(*) AS n_loans,
    sum(if(repaid, due, -(SELECT lgd_mean FROM lgd_estimate) * funded_amnt)) AS modelled_profit,
    sum(cash) AS cash_profit,
    sum(total_rec_int) FILTER (repaid) / nullif(sum(due) FILTER (repaid), 0)
        AS interest_collected_share
FROM (
    SELECT
        *,
        unnest(['term_months', 'grade', 'vintage_year']) AS segment_by,
        unnest([term_months::VARCHAR, coalesce(grade, '__missing__'), vintage_year::VARCHAR])
            AS segment,
        is_charged_off = 0 AS repaid,
        greatest(installment * term_months - funded_amnt, 0) AS due,
        total_rec_prncp + total_rec_int + total_rec_late_fee + recoveries
            - collection_recovery_fee - funded_amnt AS cash
    FROM modelled_loans
)
WHERE isfinite(cash) AND isfinite(installment)
GROUP BY segment_by, segment
