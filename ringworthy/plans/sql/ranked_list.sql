-- uses: target_list
SELECT row_number() OVER (ORDER BY priority_score DESC, customer_id) AS call_rank,
       customer_id, branch, segment, reason, priority_score, deposit_balance,
       days_since_last_txn, rationale
FROM target_list
