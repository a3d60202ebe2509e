WITH to_date AS (
    SELECT c.customer_id, month_start::DATE AS month_start, ifnull(amount, 0) AS moved,
           txn_date >= month_start AS in_month
    FROM bank_customers AS c
    JOIN generate_series(DATE '2025-04-01', DATE '2026-09-01', INTERVAL 1 MONTH)
        AS months(month_start) ON true
    LEFT JOIN bank_transactions AS t
        ON t.customer_id = c.customer_id AND txn_date <= last_day(month_start)
)
SELECT customer_id, month_start,
       count(*) FILTER (in_month) AS txn_count,
       sum(if(in_month, greatest(moved, 0), 0))::DOUBLE AS inflow,
       sum(if(in_month, greatest(-moved, 0), 0))::DOUBLE AS outflow,
       sum(moved)::DOUBLE AS running_net
FROM to_date
GROUP BY ALL
