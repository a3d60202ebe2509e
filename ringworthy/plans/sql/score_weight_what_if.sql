-- uses: listing
WITH rescored AS (
    SELECT *, (2000 * (w * least(deposit_balance, c) + (100 - w) * urgency * c) + 100 * c)::HUGEINT
              // (200 * c) AS tenths
    FROM listing,
         unnest([20, 40, 60, 80]::BIGINT[]) AS weights(w),
         unnest([25000, 75000, 250000]::BIGINT[]) AS caps(c)
    WHERE reason IS NOT NULL
),
tops AS (
    SELECT * FROM rescored
    QUALIFY row_number() OVER (PARTITION BY w, c ORDER BY tenths DESC, customer_id)
        <= ceil(count(*) OVER (PARTITION BY w, c) / 10)
)
SELECT w AS value_weight_pct, c AS value_cap, reason, count(*) AS customers,
       sum(deposit_balance)::DOUBLE AS deposits,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM tops WHERE w = 60 AND c = 75000))
           AS also_in_default
FROM tops
GROUP BY w, c, reason
