SELECT DISTINCT customer_id, txn_date,
       count(*) OVER recent AS txn_recent,
       count(*) OVER earlier AS txn_prior,
       sum(greatest(amount, 0)) OVER recent::DOUBLE AS inflow_recent,
       ifnull(sum(greatest(amount, 0)) OVER earlier, 0)::DOUBLE AS inflow_prior,
       (2000 * txn_recent + txn_prior) // nullif(2 * txn_prior, 0) / 1000 AS activity_ratio
FROM bank_transactions
WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
WINDOW recent AS (PARTITION BY customer_id ORDER BY txn_date
                  RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY customer_id ORDER BY txn_date
                   RANGE BETWEEN INTERVAL 179 DAYS PRECEDING AND INTERVAL 90 DAYS PRECEDING)
