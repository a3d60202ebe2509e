-- uses: candidate_reasons
SELECT * FROM candidate_reasons WHERE reason = 'ATTRITION_RISK'
