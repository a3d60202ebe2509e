-- uses: segment_backfill
WITH runs AS (
    SELECT customer_id, segment, min(as_of_date) AS valid_from, count(*) AS months
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY as_of_date)
                  - row_number() OVER (PARTITION BY customer_id, segment ORDER BY as_of_date) AS run
        FROM segment_backfill
    )
    GROUP BY customer_id, segment, run
)
SELECT customer_id, valid_from, lead(valid_from) OVER in_order AS valid_to,
       segment, lag(segment) OVER in_order AS previous_segment, months
FROM runs
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
