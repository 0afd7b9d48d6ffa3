-- uses: score_applications
SELECT
    request_id, caller_id, make_timestamp(epoch_us(received_at)) AS received_at,
    score_applications.* EXCLUDE (request_id)
FROM score_applications JOIN (SELECT DISTINCT * FROM score_requests) USING (request_id)
