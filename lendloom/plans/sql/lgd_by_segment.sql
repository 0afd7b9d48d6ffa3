-- uses: default_losses
SELECT
    segment_by, segment, count(*) AS n_charged_off, avg(loss) AS lgd_mean,
    quantile_cont(loss, 0.25) AS lgd_q25, median(loss) AS lgd_median,
    quantile_cont(loss, 0.75) AS lgd_q75
FROM (
    SELECT
        loss,
        unnest(['term_months', 'grade', 'vintage_year']) AS segment_by,
        unnest([term_months::VARCHAR, coalesce(grade, '__missing__'), vintage_year::VARCHAR])
            AS segment
    FROM default_losses
)
GROUP BY ALL
