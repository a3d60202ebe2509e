SELECT customer_id,
       count(DISTINCT account_type) AS product_count,
       count(*) FILTER (account_type = 'savings') > 0 AS has_savings,
       count(*) FILTER (account_type = 'credit_card') > 0 AS has_credit_card,
       count(*) FILTER (account_type = 'loan') > 0 AS has_loan,
       ifnull(sum(current_balance) FILTER (account_type = 'checking'), 0)::DOUBLE
           AS checking_balance,
       ifnull(sum(current_balance) FILTER (account_type = 'savings'), 0)::DOUBLE AS savings_balance,
       sum(greatest(current_balance, 0))::DOUBLE AS deposit_balance
FROM bank_accounts
WHERE status = 'open'
GROUP BY ALL
