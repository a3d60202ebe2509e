-- Features, money exact, for today and for the two month-ends that other statements look back to.
WITH days AS (
    SELECT unnest([DATE '2026-06-30', DATE '2026-08-31', DATE '2026-09-30']) AS as_of
),
held AS (
    SELECT as_of, customer_id,
           list(DISTINCT account_type) FILTER (account_type IS NOT NULL) AS kinds,
           sum(current_balance) FILTER (account_type = 'checking') AS checking,
           sum(current_balance) FILTER (account_type = 'savings') AS savings,
           sum(greatest(current_balance, 0)) AS deposits
    FROM (
        SELECT DATE '2026-09-30' AS as_of, * FROM bank_accounts
        UNION ALL BY NAME
        SELECT snapshot_date AS as_of, * FROM account_snapshots WHERE snapshot_date < '2026-09-30'
    )
    WHERE status = 'open'
    GROUP BY ALL
),
aged AS (
    SELECT *, as_of - txn_date AS age, coalesce(amount, 0) AS moved
    FROM days JOIN bank_transactions ON txn_date <= as_of OR as_of = '2026-09-30'
),
measured AS (
    SELECT as_of, customer_id, branch, joined_date, true_profile,
           max(txn_date) AS last_txn_date,
           min(age) AS youngest,
           count(txn_id) AS txns,
           count(*) FILTER (channel = 'mobile' OR channel = 'online') AS digital,
           count(*) FILTER (age < 90) AS txn_recent,
           count(*) FILTER (age BETWEEN 90 AND 179) AS txn_prior,
           count(*) FILTER (age < 90 AND category = 'salary') AS salary_credits_recent,
           count(*) FILTER (age BETWEEN 90 AND 179 AND category = 'salary') AS salary_credits_prior,
           sum(if(age < 90, greatest(moved, 0), 0)) AS inflow_recent,
           sum(if(age BETWEEN 90 AND 179, greatest(moved, 0), 0)) AS inflow_prior,
           sum(if(age < 90, greatest(-moved, 0), 0)) AS outflow_recent,
           sum(if(age < 365, moved, 0)) AS net_flow_12m
    FROM (SELECT * FROM bank_customers, days) LEFT JOIN aged USING (as_of, customer_id)
    GROUP BY ALL
)
SELECT as_of, customer_id, branch, joined_date,
       12 * (year(as_of) - year(joined_date)) + month(as_of) - month(joined_date) AS tenure_months,
       len(ifnull(kinds, [])) AS product_count,
       list_contains(ifnull(kinds, []), 'savings') AS has_savings,
       list_contains(ifnull(kinds, []), 'credit_card') AS has_credit_card,
       list_contains(ifnull(kinds, []), 'loan') AS has_loan,
       ifnull(checking, 0) AS checking_balance,
       ifnull(savings, 0) AS savings_balance,
       ifnull(deposits, 0) AS deposit_balance,
       last_txn_date,
       ifnull(youngest, 9999) AS days_since_last_txn,
       txn_recent, txn_prior,
       (2000 * txn_recent + txn_prior) // nullif(2 * txn_prior, 0) / 1000 AS activity_ratio,
       (100 * (2000 * inflow_recent + inflow_prior))::HUGEINT
           // nullif(200 * inflow_prior, 0)::HUGEINT / 1000 AS inflow_ratio,
       inflow_recent, inflow_prior, outflow_recent, net_flow_12m,
       ifnull((2000 * digital + txns) // nullif(2 * txns, 0) / 1000, 0) AS digital_share,
       salary_credits_recent, salary_credits_prior, true_profile
FROM measured LEFT JOIN held USING (as_of, customer_id)
