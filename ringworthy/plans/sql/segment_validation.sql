-- uses: customer_segments
WITH labelled AS (SELECT * FROM customer_segments WHERE true_profile IS NOT NULL)
SELECT s.segment, l.true_profile,
       count(c.customer_id) AS customers,
       customers / in_segment AS share_of_segment,
       customers / in_label AS share_of_label
FROM (SELECT segment, count(*) AS in_segment FROM labelled GROUP BY ALL) AS s
JOIN (SELECT true_profile, count(*) AS in_label FROM labelled GROUP BY ALL) AS l ON true
LEFT JOIN labelled AS c ON c.segment = s.segment AND c.true_profile = l.true_profile
GROUP BY s.segment, l.true_profile, in_segment, in_label
