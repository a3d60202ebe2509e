-- uses: customer_features
SELECT customer_id, txn_recent, txn_prior FROM customer_features
