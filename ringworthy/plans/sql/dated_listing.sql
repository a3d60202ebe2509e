-- uses: dated_features
-- Every customer on every date with their segment, the reasons they meet and the one listed.
WITH segmented AS (
    SELECT *,
           CASE WHEN tenure_months < 6 THEN 'New'
                WHEN days_since_last_txn >= 90 THEN 'Dormant'
                WHEN activity_ratio < 0.75 AND txn_prior >= 5 THEN 'Cooling'
                WHEN activity_ratio >= 1.15 OR inflow_ratio >= 1.25 THEN 'Growing'
                ELSE 'Stable' END AS segment,
           ifnull(tenure_months >= 6 AND deposit_balance >= 500, false) AS is_contactable
    FROM dated_features
),
matched AS (
    SELECT *,
           list_filter([
               if(segment = 'Cooling' AND deposit_balance >= 5000, 'ATTRITION_RISK', NULL),
               if(salary_credits_prior >= 2 AND salary_credits_recent = 0
                  AND deposit_balance >= 1000, 'SALARY_LOST', NULL),
               if(segment = 'Dormant', 'REACTIVATE', NULL),
               if(checking_balance >= 15000 AND NOT has_savings
                  AND days_since_last_txn < 60, 'IDLE_CASH', NULL),
               if(segment = 'Growing' AND product_count = 1, 'CROSS_SELL', NULL)
           ], lambda code: code IS NOT NULL) AS reasons
    FROM segmented
)
SELECT *, if(is_contactable, reasons[1], NULL) AS listed_reason FROM matched
