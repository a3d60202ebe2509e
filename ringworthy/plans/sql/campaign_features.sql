WITH known AS (
    SELECT member_id, m.customer_id, assigned_date - 1 AS as_of_date, as_of_date - txn_date AS age,
           category, channel, greatest(amount, 0) AS inflow
    FROM campaign_members AS m
    LEFT JOIN bank_transactions AS t
        ON t.customer_id = m.customer_id
        AND txn_date < assigned_date AND posted_at::DATE < assigned_date
)
SELECT member_id, customer_id, as_of_date,
       ifnull(min(age), 9999) AS days_since_last_txn,
       count(*) FILTER (age < 90) AS txn_recent,
       count(*) FILTER (age BETWEEN 90 AND 179) AS txn_prior,
       sum(if(age < 90, inflow, 0))::DOUBLE AS inflow_recent,
       sum(if(age BETWEEN 90 AND 179, inflow, 0))::DOUBLE AS inflow_prior,
       count(*) FILTER (age < 90 AND category = 'salary') AS salary_credits_recent,
       count(*) FILTER (age BETWEEN 90 AND 179 AND category = 'salary') AS salary_credits_prior,
       ifnull((2000 * count(*) FILTER (channel IN ('mobile', 'online')) + count(age))
              // nullif(2 * count(age), 0) / 1000, 0) AS digital_share
FROM known
GROUP BY ALL
