-- uses: listing
SELECT customer_id, branch, segment, deposit_balance::DOUBLE AS deposit_balance, product_count,
       days_since_last_txn, activity_ratio, reason, rationale, priority_score, true_profile
FROM listing
WHERE reason IS NOT NULL
