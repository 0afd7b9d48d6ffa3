-- uses: score_applications
SELECT
    feature,
    bin_label,
    count(*) AS n_cited,
    count(*) FILTER (reason_rank = 1) AS n_first,
    n_cited / (SELECT count(*) FROM score_applications WHERE recommendation = 'decline')
        AS share_of_declines,
    avg(points_lost) AS mean_points_lost
FROM adverse_action_reasons JOIN score_applications USING (request_id)
WHERE recommendation = 'decline'
GROUP BY feature, bin_label
