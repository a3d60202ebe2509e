WITH faceted AS (
    SELECT customer_id, DATE '2026-09-30' - txn_date AS age, ifnull(amount, 0) AS moved,
           unnest(['category', 'channel']) AS facet, unnest([category, channel]) AS facet_value
    FROM bank_transactions
    WHERE customer_id IS NOT NULL AND age < 180
)
SELECT customer_id, facet, facet_value,
       count(*) FILTER (age < 90) AS txn_recent,
       count(*) FILTER (age >= 90) AS txn_prior,
       sum(if(age < 90, moved, 0))::DOUBLE AS net_recent,
       sum(if(age >= 90, moved, 0))::DOUBLE AS net_prior,
       row_number() OVER (PARTITION BY customer_id, facet
                          ORDER BY txn_prior - txn_recent DESC, facet_value NULLS LAST)
           AS decline_rank
FROM faceted
GROUP BY customer_id, facet, facet_value
