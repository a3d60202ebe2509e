-- uses: txn_feed_ingest
SELECT txn_id, account_id, customer_id, txn_date, category, amount, channel, message_id,
       count(*) OVER (PARTITION BY txn_id) AS versions
FROM txn_feed_ingest
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY sent_at DESC, message_id DESC) = 1
