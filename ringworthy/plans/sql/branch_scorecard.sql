-- uses: listing
SELECT CASE grouping(branch, segment) WHEN 0 THEN 'branch_segment' WHEN 1 THEN 'branch'
            ELSE 'total' END AS grain,
       branch, segment,
       count(*) AS customers,
       count(*) FILTER (is_contactable) AS contactable,
       count(reason) AS targeted,
       ifnull(sum(deposit_balance), 0)::DOUBLE AS deposits,
       ifnull(sum(deposit_balance) FILTER (reason IS NOT NULL), 0)::DOUBLE AS deposits_at_stake,
       avg(priority_score) AS avg_score
FROM listing
GROUP BY ROLLUP (branch, segment)
