-- uses: listing
WITH sums AS (
    SELECT segment, count(*) AS n, (SELECT count(*) FROM listing) AS everyone,
           (100 * sum(deposit_balance))::HUGEINT AS cents,
           sum(product_count) AS products, sum(days_since_last_txn) AS days
    FROM listing
    GROUP BY segment
)
SELECT segment, n AS customers,
       (2000 * n + everyone) // (2 * everyone) / 10 AS pct,
       ((cents + 50 * n) // (100 * n))::DOUBLE AS avg_deposits,
       (cents + 500000) // 1000000 / 100 AS total_deposits_m,
       (200 * products + n) // (2 * n) / 100 AS avg_products,
       (sign(days) * ((2 * abs(days) + n) // (2 * n)))::DOUBLE AS avg_days_since_txn
FROM sums
ORDER BY total_deposits_m DESC, segment
