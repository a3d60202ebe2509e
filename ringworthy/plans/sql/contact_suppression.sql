-- uses: target_list
WITH marked AS (
    SELECT customer_id, reason, priority_score,
           CASE WHEN bool_or(disposition = 'do_not_call') THEN 'opted_out'
                WHEN last(disposition ORDER BY called_at, call_id) = 'wrong_number'
                    THEN 'bad_number'
                WHEN bool_or(disposition = 'reached' AND called_at >= '2026-09-01') THEN 'resting'
                ELSE 'callable' END AS contact_status
    FROM target_list LEFT JOIN call_attempts USING (customer_id)
    GROUP BY ALL
)
SELECT *, if(contact_status = 'callable', row_number() OVER in_status, NULL) AS call_rank
FROM marked
WINDOW in_status AS (PARTITION BY contact_status ORDER BY priority_score DESC, customer_id)
