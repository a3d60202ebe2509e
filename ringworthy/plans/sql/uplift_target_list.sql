-- uses: campaign_uplift, standard_reasons, priority_scores, target_list
WITH fitted AS (
    SELECT reason, ifnull(gain / nullif(max(gain) OVER (), 0), 0) AS fitted_urgency
    FROM (SELECT reason, greatest(uplift, 0) AS gain
          FROM standard_reasons LEFT JOIN campaign_uplift USING (reason))
)
SELECT customer_id, c.reason, fitted_urgency,
       60 * least(c.deposit_balance, 75000) / 75000 + 40 * fitted_urgency AS priority_score,
       t.reason AS asserted_reason, t.priority_score AS asserted_score
FROM priority_scores AS c JOIN fitted USING (reason) JOIN target_list AS t USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY fitted_urgency DESC, urgency DESC) = 1
