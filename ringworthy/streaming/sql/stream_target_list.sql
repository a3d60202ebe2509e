-- uses: target_list
SELECT * EXCLUDE (product_count, rationale, true_profile) FROM target_list
