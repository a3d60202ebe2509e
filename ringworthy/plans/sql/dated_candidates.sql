-- uses: dated_listing, standard_reasons
-- A tenth of a point is worth 125.00 of deposits.
SELECT *,
       (100 * least(deposit_balance, 75000) + 5000000 * urgency + 6250)::BIGINT // 12500 / 10
           AS priority_score
FROM dated_listing JOIN standard_reasons ON list_contains(reasons, reason)
WHERE is_contactable
