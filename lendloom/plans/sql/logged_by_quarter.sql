-- uses: logged_scores
SELECT
    'score' AS feature, 'numeric' AS kind,
    if(year(scored_utc) >= 2015, score_quarter, NULL) AS period,
    p_champion AS number, NULL::VARCHAR AS level
FROM logged_scores
