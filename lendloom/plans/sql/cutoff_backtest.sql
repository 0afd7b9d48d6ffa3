-- uses: priced_loans
WITH trials AS (
    SELECT later.vintage, unnest(range(201)) * 0.005::DOUBLE AS threshold, p_champion, profit
    FROM (SELECT DISTINCT vintage FROM priced_loans) AS later
    JOIN priced_loans AS earlier ON earlier.vintage < later.vintage
), chosen AS (
    SELECT vintage, threshold
    FROM trials
    GROUP BY vintage, threshold
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vintage
        ORDER BY round(sum(if(p_champion <= threshold, profit, 0)), 4) DESC, threshold
    )
)
SELECT
    vintage,
    threshold,
    count(*) AS n_loans,
    count(*) FILTER (p_champion <= threshold) AS n_approved,
    sum(if(p_champion <= threshold, profit, 0)) AS profit_cutoff,
    sum(if(approved, profit, 0)) AS profit_expected_value,
    sum(profit) AS profit_approve_all
FROM priced_loans JOIN chosen USING (vintage)
GROUP BY vintage, threshold
