-- uses: candidate_reasons, standard_reasons
-- Deferred acceptance: each pass strikes out the applications that a full team turns down.
WITH RECURSIVE applications AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY urgency DESC) AS choice_no
    FROM candidate_reasons
),
places AS (SELECT ceil(count(DISTINCT customer_id) / 10) AS places FROM candidate_reasons),
passes AS (
    SELECT 0 AS pass, customer_id, 0::BIGINT AS choice_no,
           NULL::BIGINT AS team_rank, true AS refused
    FROM applications
    WHERE choice_no = 1
    UNION ALL
    SELECT pass + 1, a.customer_id, a.choice_no,
           row_number() OVER in_team, row_number() OVER in_team > places
    FROM (SELECT * FROM passes QUALIFY bool_or(refused) OVER ()) AS p
    JOIN applications AS a
        ON a.customer_id = p.customer_id AND a.choice_no = p.choice_no + refused::INT
    JOIN places ON true
    WINDOW in_team AS (PARTITION BY reason ORDER BY priority_score DESC, a.customer_id)
)
SELECT customer_id, reason, priority_score, choice_no, team_rank
FROM passes JOIN applications USING (customer_id, choice_no)
WHERE pass = (SELECT max(pass) FROM passes)
