-- uses: customer_features
SELECT customer_id, salary_credits_recent, salary_credits_prior FROM customer_features
