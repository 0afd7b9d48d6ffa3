-- uses: scored_loans
SELECT
    [segment_by, coalesce(segment, '__missing__'), unnest(['champion', 'challenger'])] AS grp,
    unnest([p_champion, p_challenger]) AS p,
    is_charged_off AS y
FROM scored_loans UNPIVOT INCLUDE NULLS (
    segment FOR segment_by IN (grade, purpose, home_ownership, verification_status)
)
WHERE split = 'test'
