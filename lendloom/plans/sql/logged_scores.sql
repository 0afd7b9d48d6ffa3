SELECT DISTINCT
    loan_id,
    p_champion,
    make_timestamp(epoch_us(scored_at)) AS scored_utc,
    year(scored_utc) || 'Q' || quarter(scored_utc) AS score_quarter
FROM loan_scores
WHERE p_champion BETWEEN 0 AND 1 AND isfinite(p_champion)
