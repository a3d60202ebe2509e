-- uses: customer_segments
WITH aged AS (
    SELECT customer_id, DATE '2026-09-30' - txn_date AS age,
           (100 * greatest(amount, 0))::BIGINT AS cents_in
    FROM bank_transactions
),
measured AS (
    SELECT w, customer_id, segment AS default_segment, true_profile,
           count(*) FILTER (age < w) AS recent,
           count(*) FILTER (age >= w AND age < 2 * w) AS prior,
           sum(if(age < w, cents_in, 0)) AS in_recent,
           sum(if(age >= w AND age < 2 * w, cents_in, 0)) AS in_prior
    FROM customer_segments LEFT JOIN aged USING (customer_id),
         unnest([30, 60, 90, 120, 180]::BIGINT[]) AS lengths(w)
    GROUP BY ALL
),
segmented AS (
    SELECT *, (2000 * recent + prior) // nullif(2 * prior, 0) AS activity,
           CASE WHEN default_segment IN ('New', 'Dormant') THEN default_segment
                WHEN activity < 750 AND prior >= 5 THEN 'Cooling'
                WHEN activity >= 1150
                     OR (2000 * in_recent + in_prior) // nullif(2 * in_prior, 0) >= 1250
                     THEN 'Growing'
                ELSE 'Stable' END AS segment
    FROM measured
)
SELECT w AS window_days, segment, count(*) AS customers,
       count(*) FILTER (segment <> default_segment) AS moved_in,
       count(*) FILTER (true_profile = 'attriting') AS attriting
FROM segmented
GROUP BY ALL
