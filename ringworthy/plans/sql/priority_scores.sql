-- uses: dated_candidates
SELECT customer_id, branch, segment, deposit_balance::DOUBLE AS deposit_balance, product_count,
       days_since_last_txn, activity_ratio, reason, rationale, priority_score,
       urgency::DOUBLE AS urgency
FROM dated_candidates
WHERE as_of = '2026-09-30'
