-- uses: scored_loans
SELECT vintage AS grp, p_champion AS p, is_charged_off AS y FROM scored_loans WHERE split = 'test'
