WITH levels AS (
    SELECT customer_id, snapshot_date - DATE '2026-01-01' AS day,
           sum(if(status = 'open', greatest(current_balance, 0), 0)) AS deposits
    FROM account_snapshots
    GROUP BY ALL
),
falls AS (
    SELECT customer_id, max(earlier.deposits - later.deposits)::DOUBLE AS largest_fall,
           min(earlier.deposits) AS lowest
    FROM levels AS earlier JOIN levels AS later USING (customer_id)
    WHERE earlier.day <= later.day
    GROUP BY ALL
)
SELECT customer_id, count(*) AS snapshots,
       arg_min(deposits, day)::DOUBLE AS first_deposits,
       arg_max(deposits, day)::DOUBLE AS last_deposits,
       if(count(*) > 1, regr_slope(deposits - lowest, day), NULL) AS slope_per_day,
       largest_fall
FROM levels JOIN falls USING (customer_id)
GROUP BY ALL
