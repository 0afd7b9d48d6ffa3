-- uses: dated_loans
WITH latest AS (
    SELECT * FROM loan_updates
    WHERE updated_at < TIMESTAMPTZ '2020-03-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC, update_id DESC) = 1
), labels AS (
    SELECT
        id,
        update_id,
        if(update_id IS NULL, loans.loan_status, latest.loan_status) AS status,
        if(resolved AND matured, is_charged_off, NULL) AS old_label,
        CASE WHEN scheduled_end_date <= DATE '2020-03-01' THEN
            CASE regexp_replace(status, '^Does not meet the credit policy\. Status:', '')
                WHEN 'Fully Paid' THEN 0
                WHEN 'Charged Off' THEN 1
            END
        END AS new_label
    FROM dated_loans AS loans LEFT JOIN latest ON id = loan_id
)
SELECT
    id,
    CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed' ELSE 'relabelled'
    END AS change_kind,
    old_label, new_label, status AS loan_status, update_id
FROM labels
WHERE old_label IS DISTINCT FROM new_label
