SELECT customer_id, txn_date AS last_active_date, txn_date + 90 AS dormant_from,
       lead(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date) AS returned_on,
       ifnull(returned_on, DATE '2026-09-30') - dormant_from AS days_dormant
FROM (SELECT DISTINCT customer_id, txn_date FROM bank_transactions
      WHERE customer_id IS NOT NULL AND txn_date <= '2026-09-30')
QUALIFY dormant_from <= '2026-09-30' AND (returned_on IS NULL OR returned_on > dormant_from)
