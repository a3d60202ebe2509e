-- uses: dated_listing
SELECT ifnull(june.listed_reason, 'NONE') AS reason,
       count(*) AS customers,
       count(*) FILTER (NOT EXISTS (
           FROM bank_transactions AS t
           WHERE t.customer_id = june.customer_id AND txn_date BETWEEN '2026-07-01' AND '2026-09-30'
       )) AS went_silent,
       count(*) FILTER (2 * today.deposit_balance < june.deposit_balance) AS halved,
       sum(june.deposit_balance)::DOUBLE AS deposits_then,
       sum(today.deposit_balance)::DOUBLE AS deposits_now
FROM dated_listing AS june JOIN dated_listing AS today USING (customer_id)
WHERE june.as_of = '2026-06-30' AND today.as_of = '2026-09-30' AND june.is_contactable
GROUP BY june.listed_reason
