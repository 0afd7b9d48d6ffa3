-- uses: scored_loans
SELECT
    vintage,
    count(*) AS n_loans,
    avg(is_charged_off) AS observed_rate,
    avg(p_raw) AS mean_raw,
    avg(p_champion) AS mean_calibrated,
    observed_rate - mean_raw AS gap_before,
    observed_rate - mean_calibrated AS gap_after,
    if(gap_before = 0, 0, (gap_before - gap_after) / gap_before) AS share_closed
FROM (
    SELECT unnest([vintage, 'all']) AS vintage, is_charged_off, p_raw, p_champion
    FROM scored_loans
    WHERE split = 'test'
)
GROUP BY vintage
