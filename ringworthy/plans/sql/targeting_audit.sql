-- uses: listing
SELECT customer_id, segment,
       CASE WHEN tenure_months IS NULL THEN 'tenure_unknown'
            WHEN tenure_months < 6 THEN 'too_new'
            WHEN deposit_balance < 500 THEN 'low_deposits'
            WHEN len(reasons) = 0 THEN 'no_reason'
            ELSE 'listed' END AS outcome,
       ifnull(array_to_string(reasons, ','), '') AS matched_reasons,
       reason, priority_score
FROM listing
