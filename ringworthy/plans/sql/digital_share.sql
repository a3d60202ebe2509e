-- uses: customer_features
SELECT customer_id, digital_share FROM customer_features
