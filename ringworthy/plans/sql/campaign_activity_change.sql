WITH around AS (
    SELECT m.*, txn_date - assigned_date AS day, greatest(amount, 0) AS inflow
    FROM campaign_members AS m LEFT JOIN bank_transactions USING (customer_id)
    WHERE assigned_date <= '2026-07-02'
)
SELECT campaign, reason, arm,
       count(DISTINCT member_id) AS members,
       count(*) FILTER (day BETWEEN -90 AND -1) AS txn_before,
       count(*) FILTER (day BETWEEN 1 AND 90) AS txn_after,
       sum(if(day BETWEEN -90 AND -1, inflow, 0))::DOUBLE AS inflow_before,
       sum(if(day BETWEEN 1 AND 90, inflow, 0))::DOUBLE AS inflow_after,
       members - count(DISTINCT member_id) FILTER (day BETWEEN 1 AND 90) AS silent_after
FROM around
GROUP BY campaign, reason, arm
