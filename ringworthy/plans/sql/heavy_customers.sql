SELECT channel, customer_id,
       sum(count(*)) OVER (PARTITION BY channel)::BIGINT AS channel_rows,
       count(*) AS txn_estimate
FROM bank_transactions
WHERE customer_id IS NOT NULL
GROUP BY channel, customer_id
QUALIFY 500 * txn_estimate >= channel_rows
