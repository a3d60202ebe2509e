-- uses: customer_features
SELECT customer_id, last_txn_date, days_since_last_txn FROM customer_features
