-- uses: ranked_list
SELECT * EXCLUDE (call_rank) FROM ranked_list WHERE call_rank <= 20 ORDER BY call_rank
