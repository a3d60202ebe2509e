-- uses: listing
SELECT count(*) AS customers, count(reason) AS targeted,
       (100 * ifnull(sum(deposit_balance) FILTER (reason IS NOT NULL), 0) + 500000)::HUGEINT
           // 1000000 / 100 AS deposits_covered_m
FROM listing
