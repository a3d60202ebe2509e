WITH held AS (
    SELECT DISTINCT customer_id, account_type FROM bank_accounts
    WHERE status = 'open' AND account_type IS NOT NULL
),
products AS (SELECT account_type, count(*) AS holders FROM held GROUP BY ALL),
pairs AS (
    SELECT h.account_type AS held_product, o.account_type AS offered_product, h.holders,
           (SELECT count(*) FROM held AS a JOIN held AS b USING (customer_id)
            WHERE a.account_type = h.account_type AND b.account_type = o.account_type) AS both_held,
           o.holders / (SELECT count(DISTINCT customer_id) FROM held) AS offered_share
    FROM products AS h JOIN products AS o ON h.account_type <> o.account_type
)
SELECT * EXCLUDE (offered_share), holders - both_held AS prospects,
       both_held / holders AS confidence, confidence / offered_share AS lift
FROM pairs
