-- uses: features_by_quarter as drift_inputs, stability_index
SELECT
    period AS vintage,
    (row_number() OVER (PARTITION BY period ORDER BY round(psi, 9) DESC NULLS LAST, feature))
        ::INTEGER AS shift_rank,
    feature,
    psi,
    verdict,
    count(*) FILTER (verdict = 'shifted') OVER (PARTITION BY period) AS n_shifted,
    count(*) FILTER (verdict = 'investigate') OVER (PARTITION BY period) AS n_investigate
FROM stability_index
QUALIFY shift_rank <= 12
