-- uses: scored_loans
SELECT
    'score' AS feature, 'numeric' AS kind, if(split = 'test', vintage, NULL) AS period,
    p_champion AS number, NULL::VARCHAR AS level
FROM scored_loans
