-- uses: customer_features
SELECT customer_id, activity_ratio, inflow_ratio FROM customer_features
