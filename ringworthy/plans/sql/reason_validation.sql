-- uses: target_list
WITH counts AS (
    SELECT reason, count(*) AS n, histogram(true_profile) AS labels FROM target_list GROUP BY ALL
)
SELECT reason, n AS customers,
       (2000 * ifnull(labels['attriting'], 0) + n) // (2 * n) / 10 AS pct_attriting,
       (2000 * ifnull(labels['dormant'], 0) + n) // (2 * n) / 10 AS pct_dormant,
       (2000 * ifnull(labels['growing'], 0) + n) // (2 * n) / 10 AS pct_growing,
       (2000 * ifnull(labels['stable'], 0) + n) // (2 * n) / 10 AS pct_stable
FROM counts
ORDER BY n DESC, reason
