-- uses: listing
WITH ranked AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY priority_score DESC, customer_id) - 1)
              // count(*) OVER () + 1 AS decile
    FROM listing
    WHERE reason IS NOT NULL
),
deciles AS (
    SELECT decile, count(*) AS customers, min(priority_score) AS min_score,
           sum(deposit_balance)::DOUBLE AS deposits,
           count(*) FILTER (true_profile IN ('attriting', 'dormant')) AS at_risk
    FROM ranked
    GROUP BY ALL
),
base AS (
    SELECT count(*) AS everyone,
           count(*) FILTER (true_profile IN ('attriting', 'dormant')) AS all_at_risk
    FROM bank_customers
)
SELECT deciles.*,
       sum(at_risk) OVER (ORDER BY decile) / nullif(all_at_risk, 0) AS captured_share,
       captured_share / (sum(customers) OVER (ORDER BY decile) / everyone) AS cumulative_lift
FROM deciles, base
