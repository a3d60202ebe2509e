-- uses: customer_segments
WITH scored AS (
    SELECT ratio_pct, min_prior_txns,
           count(true_profile) AS flagged,
           count(*) FILTER (true_profile = 'attriting') AS hits
    FROM range(30, 101, 5) AS ratios(ratio_pct)
    JOIN range(1, 16) AS counts(min_prior_txns) ON true
    LEFT JOIN (FROM customer_segments WHERE segment NOT IN ('New', 'Dormant'))
        ON activity_ratio < ratio_pct / 100 AND txn_prior >= min_prior_txns
    GROUP BY ALL
),
with_f1 AS (
    SELECT *, ifnull(2 * hits / nullif(
               flagged + (SELECT count(*) FROM bank_customers WHERE true_profile = 'attriting'), 0
           ), 0) AS f1
    FROM scored
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, ratio_pct, min_prior_txns) = 1 AS is_best
FROM with_f1
