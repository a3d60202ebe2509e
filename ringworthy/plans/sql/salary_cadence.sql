WITH gaps AS (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date) AS gap
    FROM (SELECT DISTINCT customer_id, txn_date FROM bank_transactions
          WHERE category = 'salary' AND customer_id IS NOT NULL AND txn_date <= '2026-09-30')
)
SELECT customer_id, count(*) AS pay_days, max(txn_date) AS last_pay_date,
       median(gap) AS median_gap_days,
       DATE '2026-09-30' - last_pay_date AS days_since_pay,
       days_since_pay > 2 * median_gap_days AS is_overdue
FROM gaps
GROUP BY customer_id
HAVING pay_days >= 3
