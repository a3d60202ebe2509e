-- uses: contactable
WITH feature_values AS (
    UNPIVOT (
        SELECT customer_id AS owner,
               COLUMNS('_(id|months|count|balance|recent|prior|ratio|12m|share)$|^days_')::DOUBLE
        FROM contactable
    ) ON COLUMNS(* EXCLUDE (owner)) INTO NAME feature VALUE actual
),
conditions_met AS (
    SELECT owner AS customer_id, rule_id, count(*) AS met
    FROM (SELECT rule_id, unnest(conditions, recursive := true) FROM reason_rules)
    JOIN feature_values USING (feature)
    WHERE NOT isnan(bound)
      AND CASE comparison WHEN '<' THEN actual < bound WHEN '<=' THEN actual <= bound
                          WHEN '=' THEN actual = bound WHEN '>=' THEN actual >= bound
                          WHEN '>' THEN actual > bound END
    GROUP BY ALL
)
SELECT c.customer_id, r.rule_id, r.reason, r.rationale,
       count(*) OVER (PARTITION BY c.customer_id) AS rules_matched,
       60 * least(deposit_balance, 75000) / 75000 + 40 * urgency AS priority_score
FROM contactable AS c
JOIN reason_rules AS r ON r.segment IS NULL OR r.segment = c.segment
LEFT JOIN conditions_met AS m ON m.customer_id = c.customer_id AND m.rule_id = r.rule_id
WHERE urgency BETWEEN 0 AND 1 AND ifnull(met, 0) = ifnull(len(conditions), 0)
QUALIFY row_number() OVER (PARTITION BY c.customer_id ORDER BY urgency DESC, r.rule_id) = 1
