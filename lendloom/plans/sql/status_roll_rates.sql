WITH month_ends AS (
    SELECT
        loan_id,
        date_trunc('month', make_timestamp(epoch_us(updated_at)))::DATE AS month,
        coalesce(loan_status, '__missing__') AS to_status
    FROM loan_updates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY loan_id, month ORDER BY updated_at DESC, update_id DESC
    )
), moves AS (
    SELECT
        month,
        lag(to_status, 1, coalesce(loan_status, '__missing__'))
            OVER (PARTITION BY id ORDER BY month) AS from_status,
        to_status
    FROM month_ends JOIN raw_loans ON id = loan_id
)
SELECT
    month, from_status, to_status, count(*) AS n_loans,
    count(*) / sum(count(*)) OVER (PARTITION BY month, from_status) AS roll_rate
FROM moves
GROUP BY month, from_status, to_status
