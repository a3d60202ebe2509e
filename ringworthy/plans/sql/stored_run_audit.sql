-- uses: listing, candidate_reasons
SELECT l.customer_id, l.segment, c.reason, c.urgency,
    ifnull(c.reason = l.reason, false) AS is_listed_reason,
    CASE WHEN c.reason = l.reason THEN c.priority_score END AS priority_score,
    DATE '2026-09-30' AS as_of_date,
    6::BIGINT AS new_customer_months,
    90::BIGINT AS dormant_days,
    0.75::DOUBLE AS cooling_activity_ratio,
    5::BIGINT AS min_prior_txns_for_trend,
    1.15::DOUBLE AS growing_activity_ratio,
    1.25::DOUBLE AS growing_inflow_ratio
FROM listing AS l
LEFT JOIN candidate_reasons AS c ON c.customer_id = l.customer_id
WHERE l.tenure_months >= 6 AND l.deposit_balance >= 500
