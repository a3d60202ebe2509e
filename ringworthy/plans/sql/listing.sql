-- uses: dated_listing, dated_candidates
-- Today's customers, money exact; reason, urgency, rationale and score are null unless listed.
SELECT l.*, c.reason, c.urgency, c.rationale, c.priority_score
FROM dated_listing AS l
LEFT JOIN dated_candidates AS c
    ON c.as_of = l.as_of AND c.customer_id = l.customer_id AND c.reason = l.listed_reason
WHERE l.as_of = '2026-09-30'
