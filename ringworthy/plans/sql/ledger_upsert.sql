-- uses: txn_feed_ingest
WITH newest AS (
    SELECT * FROM txn_feed_ingest WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT DISTINCT txn_id, account_id, customer_id, txn_date, category, amount::DOUBLE AS amount,
       channel, posted_at, 'kept' AS origin
FROM bank_transactions ANTI JOIN newest USING (txn_id)
UNION ALL
SELECT txn_id, account_id, customer_id, txn_date, category, amount, channel, sent_at,
       if(txn_id IN (SELECT txn_id FROM bank_transactions), 'updated', 'inserted')
FROM newest
