WITH deciding AS (
    SELECT * FROM account_changes WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM bank_accounts ANTI JOIN deciding USING (account_id)
UNION ALL
SELECT account_id, customer_id, account_type, opened_date, current_balance, status, change_id
FROM deciding
WHERE change_type <> 'delete'
