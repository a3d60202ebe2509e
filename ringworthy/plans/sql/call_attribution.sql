SELECT account_id, a.customer_id, account_type, call_id,
       opened_date - called_at::DATE AS days_to_open, campaign, reason
FROM bank_accounts AS a
JOIN call_attempts AS c ON c.customer_id = a.customer_id
LEFT JOIN campaign_members USING (member_id)
WHERE disposition = 'reached' AND days_to_open BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY called_at DESC, call_id DESC) = 1
