-- uses: listing
SELECT count(*) AS customers,
       (200 * sum(product_count) + customers) // (2 * customers) / 100 AS avg_products,
       (20 * sum(txn_recent) + customers) // (2 * customers) / 10 AS avg_txn_recent,
       (2 * sum((1000 * digital_share)::BIGINT) + customers) // (2 * customers) / 1000
           AS avg_digital_share
FROM listing
