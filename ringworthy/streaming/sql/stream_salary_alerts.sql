WITH salaries AS (
    SELECT customer_id, txn_date FROM bank_transactions
    WHERE category = 'salary' AND customer_id IS NOT NULL AND txn_date <= '2026-09-30'
)
SELECT customer_id, paid.txn_date AS last_salary_date, paid.txn_date + 90 AS alert_date,
       count(*) FILTER (paid.txn_date - other.txn_date BETWEEN 0 AND 89) AS prior_credits,
       min(other.txn_date) FILTER (other.txn_date > paid.txn_date) AS resumed_on
FROM (SELECT DISTINCT * FROM salaries) AS paid JOIN salaries AS other USING (customer_id)
GROUP BY customer_id, paid.txn_date
HAVING prior_credits >= 2 AND alert_date <= '2026-09-30'
   AND (resumed_on IS NULL OR resumed_on > alert_date)
