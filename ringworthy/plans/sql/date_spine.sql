WITH calendar AS (
    SELECT account_id, customer_id, unnest(range(540)) AS day_offset
    FROM bank_accounts SEMI JOIN bank_customers USING (customer_id)
    WHERE account_type = 'checking'
)
SELECT c.*, DATE '2026-09-30' - day_offset::INT AS spine_date, count(txn_id) AS txn_count
FROM calendar AS c
LEFT JOIN bank_transactions AS t
    ON t.account_id = c.account_id AND DATE '2026-09-30' - txn_date = day_offset
GROUP BY ALL
