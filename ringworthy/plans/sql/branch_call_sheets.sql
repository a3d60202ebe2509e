-- uses: target_list
SELECT branch,
       (row_number() OVER in_branch + 19) // 20 AS sheet_no,
       row_number() OVER in_branch AS branch_rank,
       customer_id, reason, priority_score, deposit_balance, rationale
FROM target_list
WINDOW in_branch AS (PARTITION BY branch ORDER BY priority_score DESC, customer_id)
