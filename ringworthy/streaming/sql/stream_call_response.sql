SELECT call_id, c.customer_id, called_at, count(txn_id) AS responses,
       sum(greatest(amount, 0))::DOUBLE AS inflow, min(posted_at) AS first_response_at
FROM (SELECT DISTINCT * FROM call_attempts) AS c
LEFT JOIN (SELECT DISTINCT * FROM bank_transactions) AS t
    ON t.customer_id = c.customer_id
    AND posted_at > called_at AND posted_at <= called_at + INTERVAL 14 DAYS
WHERE disposition = 'reached' AND c.customer_id IS NOT NULL
GROUP BY ALL
