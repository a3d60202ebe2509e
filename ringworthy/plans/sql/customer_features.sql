-- uses: customer_segments
SELECT * EXCLUDE (segment) FROM customer_segments
