-- uses: customer_features
WITH names AS (
    SELECT ['tenure_months', 'product_count', 'deposit_balance', 'days_since_last_txn',
            'txn_recent', 'activity_ratio', 'inflow_ratio', 'net_flow_12m', 'digital_share',
            'salary_credits_recent'] AS features
),
cells AS (
    SELECT unnest(features) AS feature, true_profile
    FROM names, unnest(['attriting', 'dormant', 'growing', 'stable']) AS labels(true_profile)
),
observed AS (
    SELECT * FROM (
        SELECT true_profile AS label, unnest(features) AS feature,
               unnest([tenure_months, product_count, deposit_balance, days_since_last_txn,
                       txn_recent, activity_ratio, inflow_ratio, net_flow_12m, digital_share,
                       salary_credits_recent]) AS x
        FROM customer_features, names
    )
    WHERE label IS NOT NULL AND x IS NOT NULL
),
pairs AS (
    SELECT feature, p.label AS true_profile, avg((sign(p.x - n.x) + 1) / 2) AS auc
    FROM observed AS p JOIN observed AS n USING (feature)
    WHERE p.label <> n.label
    GROUP BY ALL
)
SELECT feature, true_profile,
       count(*) FILTER (label = true_profile) AS positives,
       count(*) FILTER (label <> true_profile) AS negatives,
       auc
FROM cells LEFT JOIN observed USING (feature) LEFT JOIN pairs USING (feature, true_profile)
GROUP BY ALL
