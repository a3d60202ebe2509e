SELECT date_trunc('quarter', joined_date)::DATE AS cohort_start, first_day::DATE AS month_start,
       count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT t.customer_id) AS active,
       count(DISTINCT t.customer_id) FILTER (category = 'salary') AS salaried,
       active / customers AS active_share
FROM bank_customers AS c
JOIN generate_series(DATE '2025-04-01', DATE '2026-09-01', INTERVAL 1 MONTH) AS months(first_day)
    ON joined_date <= last_day(first_day)
LEFT JOIN bank_transactions AS t
    ON t.customer_id = c.customer_id AND date_trunc('month', txn_date) = first_day
GROUP BY cohort_start, month_start
