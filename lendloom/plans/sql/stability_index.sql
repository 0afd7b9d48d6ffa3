-- uses: stability_terms
SELECT
    feature,
    kind,
    period,
    n_values,
    sum(psi_contribution) FILTER (least(n_baseline, n_values) >= if(kind = 'numeric', 100, 1))
        AS psi,
    CASE
        WHEN psi IS NULL THEN 'insufficient data'
        WHEN psi < 0.10 THEN 'stable'
        WHEN psi < 0.25 THEN 'investigate'
        ELSE 'shifted'
    END AS verdict
FROM stability_terms
GROUP BY feature, kind, period, n_values
