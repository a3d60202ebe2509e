SELECT customer_id,
       count(*) AS txn_total,
       count(*) FILTER (channel IN ('mobile', 'online')) AS txn_digital,
       max(txn_date) AS last_txn_date,
       count(*) FILTER (age < 90) AS txn_recent,
       count(*) FILTER (age BETWEEN 90 AND 179) AS txn_prior,
       sum(if(age < 90, greatest(amount, 0), 0))::DOUBLE AS inflow_recent,
       sum(if(age BETWEEN 90 AND 179, greatest(amount, 0), 0))::DOUBLE AS inflow_prior,
       count(*) FILTER (age < 90 AND category = 'salary') AS salary_credits_recent,
       count(*) FILTER (age BETWEEN 90 AND 179 AND category = 'salary') AS salary_credits_prior,
       ifnull(sum(amount) FILTER (age < 365), 0)::DOUBLE AS net_flow_12m
FROM (SELECT *, DATE '2026-09-30' - txn_date AS age FROM bank_transactions)
WHERE customer_id IS NOT NULL
GROUP BY ALL
