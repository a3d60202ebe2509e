-- uses: month_end_segments
SELECT as_of_date, customer_id, known.segment AS known_segment,
       restated.segment AS restated_segment, restated.txns - known.txns AS late_rows
FROM month_end_segments AS known
JOIN month_end_segments AS restated USING (as_of_date, customer_id)
WHERE known.booked_only AND NOT restated.booked_only AND known.segment <> restated.segment
