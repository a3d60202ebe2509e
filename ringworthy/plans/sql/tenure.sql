-- uses: customer_features
SELECT customer_id, joined_date, tenure_months FROM customer_features
