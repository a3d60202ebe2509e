-- uses: listing
SELECT reason, count(*) AS customers,
       ((100 * sum(deposit_balance))::HUGEINT + 500000) // 1000000 / 100 AS deposits_at_stake_m,
       (2 * sum((10 * priority_score)::BIGINT) + customers) // (2 * customers) / 10 AS avg_score
FROM listing
WHERE reason IS NOT NULL
GROUP BY reason
ORDER BY deposits_at_stake_m DESC, reason
