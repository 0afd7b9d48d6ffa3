-- uses: priced_loans
SELECT
    id, exposure, interest_if_paid, loss_if_default, breakeven_p, expected_value, approved, profit
FROM priced_loans
