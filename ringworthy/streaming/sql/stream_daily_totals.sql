SELECT txn_date, channel, count(*) AS txn_count,
       sum(greatest(amount, 0))::DOUBLE AS inflow,
       sum(greatest(-amount, 0))::DOUBLE AS outflow,
       count(*) FILTER (posted_at::DATE - txn_date > 3) AS posted_late
FROM (SELECT DISTINCT * FROM bank_transactions)
GROUP BY ALL
