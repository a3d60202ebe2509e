-- uses: listing
WITH scenarios AS (
    SELECT COLUMNS('_(id|months|days|trend)$'),
           if(isnan(COLUMNS('.*_ratio')), NULL, COLUMNS('.*_ratio')) AS '\0'
    FROM threshold_scenarios
),
tried AS (
    SELECT scenario_id, l.* EXCLUDE (segment), l.segment AS default_segment,
           CASE WHEN tenure_months < ifnull(new_customer_months, 6) THEN 'New'
                WHEN days_since_last_txn >= ifnull(dormant_days, 90) THEN 'Dormant'
                WHEN activity_ratio < ifnull(cooling_activity_ratio, 0.75)
                     AND txn_prior >= ifnull(min_prior_txns_for_trend, 5) THEN 'Cooling'
                WHEN activity_ratio >= ifnull(growing_activity_ratio, 1.15)
                     OR inflow_ratio >= ifnull(growing_inflow_ratio, 1.25) THEN 'Growing'
                ELSE 'Stable' END AS segment
    FROM listing AS l, scenarios
),
judged AS (
    SELECT *, is_contactable AND (
               list_has_any(reasons, ['SALARY_LOST', 'IDLE_CASH'])
               OR segment = 'Cooling' AND deposit_balance >= 5000
               OR segment = 'Dormant'
               OR segment = 'Growing' AND product_count = 1) AS listed
    FROM tried
)
SELECT scenario_id, segment, count(*) AS customers,
       count(*) FILTER (segment <> default_segment) AS moved_in,
       count(*) FILTER (listed) AS targeted,
       sum(if(listed, deposit_balance, 0))::DOUBLE AS deposits_at_stake
FROM judged
GROUP BY ALL
