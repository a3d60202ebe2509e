WITH days AS (
    SELECT customer_id, txn_date, count(*) AS txns, ifnull(sum(amount), 0) AS net,
           txn_date - lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date) AS gap
    FROM bank_transactions
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY customer_id, txn_date
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > 90) OVER (PARTITION BY customer_id ORDER BY txn_date) AS episode
    FROM days
)
SELECT customer_id, min(txn_date) AS first_date, max(txn_date) AS last_date,
       sum(txns)::BIGINT AS txn_count, sum(net)::DOUBLE AS net_flow,
       last_date + 90 <= '2026-09-30' AS has_ended
FROM numbered
GROUP BY customer_id, episode
