-- uses: dated_candidates
SELECT reason AS matched_reason, listed_reason,
       count(*) AS customers,
       sum(deposit_balance)::DOUBLE AS deposits,
       customers / sum(customers) OVER (PARTITION BY reason) AS share_of_matched
FROM dated_candidates
WHERE as_of = '2026-09-30'
GROUP BY reason, listed_reason
