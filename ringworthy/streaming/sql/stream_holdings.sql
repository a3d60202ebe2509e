-- uses: merged_accounts
SELECT customer_id,
       count(DISTINCT account_type) AS product_count,
       count(*) FILTER (account_type = 'savings') > 0 AS has_savings,
       ifnull(sum(current_balance) FILTER (account_type = 'checking'), 0)::DOUBLE
           AS checking_balance,
       sum(greatest(current_balance, 0))::DOUBLE AS deposit_balance
FROM merged_accounts
WHERE status = 'open' AND customer_id IS NOT NULL
GROUP BY ALL
