-- uses: segment_backfill
SELECT later.as_of_date, earlier.segment AS from_segment, later.segment AS to_segment,
       count(*) AS customers,
       customers / sum(customers) OVER (PARTITION BY later.as_of_date, earlier.segment)
           AS share_of_from
FROM segment_backfill AS earlier
JOIN segment_backfill AS later
    ON later.customer_id = earlier.customer_id
    AND later.as_of_date = last_day(earlier.as_of_date + 1)
GROUP BY later.as_of_date, earlier.segment, later.segment
