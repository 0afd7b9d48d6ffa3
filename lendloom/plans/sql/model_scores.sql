-- uses: scored_loans
SELECT
    unnest(['raw', 'champion', 'challenger', 'baseline']) AS grp,
    unnest([
        p_raw, p_champion, p_challenger,
        (SELECT avg(is_charged_off) FROM scored_loans WHERE split = 'fit')
    ]) AS p,
    is_charged_off AS y
FROM scored_loans
WHERE split = 'test'
