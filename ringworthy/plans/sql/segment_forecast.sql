-- uses: segment_backfill, segment_transitions
WITH RECURSIVE names AS (
    SELECT unnest(['New', 'Dormant', 'Cooling', 'Growing', 'Stable']) AS segment
),
chances AS (
    SELECT f.segment AS source, t.segment AS target,
           ifnull(sum(if(to_segment = t.segment, customers, 0)) / sum(customers),
                  (f.segment = t.segment)::INT) AS chance
    FROM names AS f JOIN names AS t ON true
    LEFT JOIN segment_transitions ON from_segment = f.segment
    GROUP BY f.segment, t.segment
),
projected AS (
    SELECT branch, 0::BIGINT AS months_ahead, n.segment,
           count(b.customer_id)::DOUBLE AS expected_customers
    FROM bank_customers AS c JOIN names AS n ON true
    LEFT JOIN segment_backfill AS b
        ON b.customer_id = c.customer_id AND b.segment = n.segment AND as_of_date = '2026-09-30'
    GROUP BY ALL
    UNION ALL
    SELECT branch, months_ahead + 1, target, sum(expected_customers * chance)
    FROM projected JOIN chances ON source = segment
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM projected
