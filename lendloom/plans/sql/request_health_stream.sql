-- uses: score_applications
SELECT
    date_trunc('hour', make_timestamp(epoch_us(coalesce(sent_at, received_at)))) AS hour_start,
    count(*) AS n_requests,
    count(*) FILTER (recommendation IS NULL) AS n_invalid,
    count(*) FILTER (epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS n_late,
    count(*) FILTER (recommendation = 'approve') AS n_approved,
    avg(probability_of_default) AS mean_probability,
    avg(fields_defaulted) AS mean_fields_defaulted
FROM (SELECT DISTINCT * FROM score_requests) LEFT JOIN score_applications USING (request_id)
GROUP BY hour_start
