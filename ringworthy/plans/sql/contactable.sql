-- uses: customer_segments
SELECT * FROM customer_segments WHERE tenure_months >= 6 AND deposit_balance >= 500
