-- uses: merged_accounts
SELECT * REPLACE (current_balance::DOUBLE AS current_balance) FROM merged_accounts
