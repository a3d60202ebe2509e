-- uses: target_list
WITH cells AS (
    SELECT r.*, l.*,
           (SELECT count(*) FROM bank_customers) AS everyone,
           (SELECT count(*) FROM target_list AS t
            WHERE t.reason = r.reason AND t.true_profile = l.true_profile) AS customers
    FROM (SELECT reason, count(*) AS in_reason FROM target_list GROUP BY ALL) AS r,
         (SELECT true_profile, count(*) AS in_label FROM bank_customers GROUP BY ALL) AS l
    WHERE l.true_profile IS NOT NULL
)
SELECT reason, true_profile, customers,
       customers / in_reason AS reason_share,
       in_label / everyone AS base_rate,
       (2000 * customers * everyone + in_reason * in_label) // (2 * in_reason * in_label) / 1000
           AS lift
FROM cells
