SELECT row_number() OVER (ORDER BY txn_date NULLS LAST, account_id, txn_id) AS seq_no, *
FROM (
    SELECT DISTINCT txn_id, account_id, customer_id, txn_date, amount::DOUBLE AS amount
    FROM bank_transactions
)
