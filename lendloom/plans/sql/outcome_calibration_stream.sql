-- uses: loan_status_stream, logged_scores
SELECT
    score_quarter, count(*) AS n_resolved, sum(y)::BIGINT AS n_charged_off, avg(y) AS default_rate,
    avg(p_champion) AS mean_predicted, avg((p_champion - y) ^ 2) AS brier
FROM logged_scores JOIN (
    SELECT loan_id,
    CASE regexp_replace(loan_status, '^Does not meet the credit policy\. Status:', '')
        WHEN 'Fully Paid' THEN 0
        WHEN 'Charged Off' THEN 1
    END AS y
    FROM loan_status_stream
) USING (loan_id)
WHERE y IS NOT NULL
GROUP BY score_quarter
