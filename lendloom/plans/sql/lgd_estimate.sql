-- uses: default_losses
SELECT
    count(*) AS n_charged_off, avg(loss) AS lgd_mean, quantile_cont(loss, 0.25) AS lgd_q25,
    median(loss) AS lgd_median, quantile_cont(loss, 0.75) AS lgd_q75,
    avg(recoveries / funded_amnt) FILTER (isfinite(recoveries)) AS recovery_rate_mean
FROM default_losses
