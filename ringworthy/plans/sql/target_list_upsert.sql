-- uses: dated_candidates
WITH listed AS (SELECT * FROM dated_candidates WHERE reason = listed_reason)
SELECT customer_id,
       CASE WHEN o.reason IS NULL THEN 'added'
            WHEN n.reason IS NULL THEN 'dropped'
            WHEN o.reason <> n.reason THEN 'reason_changed'
            WHEN o.priority_score <> n.priority_score THEN 'rescored'
            ELSE 'unchanged' END AS list_change,
       o.reason AS old_reason, n.reason AS new_reason,
       o.priority_score AS old_score, n.priority_score AS new_score
FROM (FROM listed WHERE as_of = '2026-08-31') AS o
FULL JOIN (FROM listed WHERE as_of = '2026-09-30') AS n USING (customer_id)
