-- uses: month_end_segments
SELECT * EXCLUDE (booked_only, txns) FROM month_end_segments WHERE NOT booked_only
