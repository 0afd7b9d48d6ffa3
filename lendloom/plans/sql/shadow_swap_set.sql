-- uses: priced_loans
SELECT
    vintage,
    if(approved, 'approve', 'decline') AS champion_decision,
    if(p_challenger < breakeven_p, 'approve', 'decline') AS challenger_decision,
    count(*) AS n_loans,
    count(*) / sum(count(*)) OVER (PARTITION BY vintage) AS share_of_vintage,
    avg(is_charged_off) AS default_rate,
    sum(exposure) AS exposure,
    sum(profit) AS profit_if_granted
FROM priced_loans
GROUP BY vintage, champion_decision, challenger_decision
