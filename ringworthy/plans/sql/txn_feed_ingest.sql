WITH documents AS (
    SELECT DISTINCT message_id, sent_at, if(json_valid(payload), payload, 'null') AS doc
    FROM txn_feed
),
fields AS (
    SELECT *,
           list_transform(['$.txn_id', '$.account_id', '$.customer_id'], lambda path:
               if(json_type(doc, path) LIKE '%BIGINT', TRY_CAST(doc ->> path AS BIGINT), NULL)
           ) AS ids,
           list_transform(['$.txn_date', '$.category', '$.amount', '$.channel'], lambda path:
               if(json_type(doc, path) = 'VARCHAR', doc ->> path, NULL)
           ) AS texts
    FROM documents
),
judged AS (
    SELECT *,
           CASE WHEN json_type(doc) <> 'OBJECT' THEN 'malformed'
                WHEN list_count(ids) < 3 THEN 'bad_id'
                WHEN NOT regexp_full_match(texts[1], '\d{4}-\d\d-\d\d')
                     OR TRY_CAST(texts[1] AS DATE) IS NULL THEN 'bad_date'
                WHEN regexp_full_match(texts[3], '-?\d{1,16}(\.\d\d?)?') THEN 'ok'
                ELSE 'bad_amount' END AS verdict
    FROM fields
)
SELECT message_id, sent_at, verdict,
       ids[1] AS txn_id, ids[2] AS account_id, ids[3] AS customer_id,
       TRY_CAST(texts[1] AS DATE) AS txn_date, texts[2] AS category,
       TRY_CAST(texts[3] AS DOUBLE) AS amount, texts[4] AS channel
FROM judged
WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT message_id, sent_at, verdict FROM judged WHERE verdict <> 'ok'
