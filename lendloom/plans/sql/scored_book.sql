-- uses: scored_loans
SELECT id, split, vintage, is_charged_off, p_raw, p_champion, p_challenger FROM scored_loans
