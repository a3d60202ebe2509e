-- uses: priority_scores
SELECT customer_id, reason, urgency, rationale, priority_score FROM priority_scores
