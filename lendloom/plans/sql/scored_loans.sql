-- uses: modelled_loans
SELECT modelled_loans.*, p_raw, p_champion, p_challenger
FROM modelled_loans JOIN (SELECT DISTINCT * FROM loan_scores) ON id = loan_id
WHERE p_raw BETWEEN 0 AND 1 AND p_champion BETWEEN 0 AND 1 AND p_challenger BETWEEN 0 AND 1
    AND isfinite(p_raw + p_champion + p_challenger)
