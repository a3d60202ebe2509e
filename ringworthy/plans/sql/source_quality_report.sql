WITH ledger AS (
    SELECT t.*, a.customer_id AS owner_id, row_number() OVER (PARTITION BY txn_id) AS copy_no
    FROM bank_transactions AS t LEFT JOIN bank_accounts AS a USING (account_id)
),
known AS (SELECT customer_id FROM bank_customers),
counts AS (
    SELECT count(*) AS checked,
           count(*) FILTER (joined_date IS NULL OR joined_date > '2026-09-30') AS joined_invalid
    FROM bank_customers
    UNION ALL BY NAME
    SELECT count(*) AS checked,
           count(*) FILTER (customer_id NOT IN (FROM known)) AS owner_unknown,
           count(*) FILTER (current_balance IS NULL) AS balance_missing,
           count(*) FILTER (ifnull(status, '') NOT IN ('open', 'closed', 'frozen'))
               AS status_unknown
    FROM bank_accounts
    UNION ALL BY NAME
    SELECT count(*) AS checked,
           count(*) FILTER (copy_no > 1) AS txn_repeated,
           count(*) FILTER (customer_id IS NULL OR customer_id NOT IN (FROM known))
               AS customer_unknown,
           count(*) FILTER (owner_id IS NULL) AS account_unknown,
           count(*) FILTER (customer_id <> owner_id) AS owner_mismatch,
           count(*) FILTER (txn_date IS NULL) AS date_missing,
           count(*) FILTER (txn_date > '2026-09-30') AS date_future,
           count(*) FILTER (amount IS NULL) AS amount_missing,
           count(*) FILTER (
               category IN ('salary', 'transfer_in') AND amount < 0
               OR category IN ('card_purchase', 'bill_pay', 'atm_withdrawal', 'fee') AND amount > 0
           ) AS sign_wrong,
           count(*) FILTER (posted_at::DATE - txn_date > 3) AS posted_late
    FROM ledger
)
SELECT check_name, checked, failed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked)) INTO NAME check_name VALUE failed)
