SELECT 'customers' AS tbl, (SELECT count(*) FROM bank_customers) AS rows
UNION ALL
SELECT 'accounts', (SELECT count(*) FROM bank_accounts)
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM bank_transactions)
