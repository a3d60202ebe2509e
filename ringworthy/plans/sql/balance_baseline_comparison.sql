-- uses: listing
WITH chosen AS (
    (SELECT 'balance' AS ranking, * FROM listing
     ORDER BY deposit_balance DESC, customer_id LIMIT 500)
    UNION ALL
    (SELECT 'priority', * FROM listing WHERE reason IS NOT NULL
     ORDER BY priority_score DESC, customer_id LIMIT 500)
)
SELECT ranking, count(customer_id) AS customers,
       ifnull(sum(deposit_balance), 0)::DOUBLE AS deposits,
       count(*) FILTER (true_profile IN ('attriting', 'dormant')) AS at_risk,
       count(customer_id) - count(reason) AS without_reason,
       count(*) FILTER (times_chosen = 2) AS in_both
FROM unnest(['balance', 'priority']) AS rankings(ranking)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY customer_id) AS times_chosen FROM chosen)
    USING (ranking)
GROUP BY ALL
