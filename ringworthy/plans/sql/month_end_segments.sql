-- Segments on twelve month-ends, from all rows and from only those booked by then.
WITH views AS (
    SELECT last_day(DATE '2025-10-01' + to_months(months::INT)) AS as_of_date,
           unnest([false, true]) AS booked_only
    FROM range(12) AS back(months)
),
aged AS (
    SELECT v.*, c.customer_id, joined_date, as_of_date - txn_date AS age,
           (100 * greatest(amount, 0))::BIGINT AS cents_in
    FROM views AS v
    JOIN bank_customers AS c ON joined_date IS NULL OR joined_date <= as_of_date
    LEFT JOIN bank_transactions AS t
        ON t.customer_id = c.customer_id AND txn_date <= as_of_date
        AND posted_at::DATE <= if(booked_only, as_of_date, DATE 'infinity')
),
measured AS (
    SELECT as_of_date, booked_only, customer_id, joined_date,
           count(age) AS txns,
           ifnull(min(age), 9999) AS days_since_last_txn,
           count(*) FILTER (age < 90) AS txn_recent,
           count(*) FILTER (age BETWEEN 90 AND 179) AS txn_prior,
           sum(if(age < 90, cents_in, 0)) AS in_recent,
           sum(if(age BETWEEN 90 AND 179, cents_in, 0)) AS in_prior
    FROM aged
    GROUP BY ALL
)
SELECT as_of_date, booked_only, txns, customer_id,
       date_diff('month', joined_date, as_of_date) AS tenure_months,
       days_since_last_txn, txn_recent, txn_prior,
       (2000 * txn_recent + txn_prior) // nullif(2 * txn_prior, 0) / 1000 AS activity_ratio,
       (2000 * in_recent + in_prior) // nullif(2 * in_prior, 0) / 1000 AS inflow_ratio,
       CASE WHEN tenure_months < 6 THEN 'New'
            WHEN days_since_last_txn >= 90 THEN 'Dormant'
            WHEN activity_ratio < 0.75 AND txn_prior >= 5 THEN 'Cooling'
            WHEN activity_ratio >= 1.15 OR inflow_ratio >= 1.25 THEN 'Growing'
            ELSE 'Stable' END AS segment
FROM measured
