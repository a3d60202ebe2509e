SELECT txn_id, account_id, t.customer_id, txn_date, category, amount::DOUBLE AS amount, channel,
       count(*) AS copies,
       CASE WHEN t.customer_id IS NULL OR txn_date IS NULL OR amount IS NULL THEN 'missing_field'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN a.customer_id IS NULL THEN 'unknown_account'
            WHEN a.customer_id <> t.customer_id THEN 'owner_mismatch'
            ELSE 'ok' END AS verdict
FROM bank_transactions AS t
LEFT JOIN bank_accounts AS a USING (account_id)
LEFT JOIN bank_customers AS c ON c.customer_id = t.customer_id
GROUP BY ALL
