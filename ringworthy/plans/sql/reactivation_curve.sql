-- uses: dormancy_spells
WITH lengths AS (
    SELECT days_dormant,
           (SELECT count(*) FROM dormancy_spells WHERE days_dormant >= s.days_dormant) AS at_risk,
           count(returned_on) AS returned,
           count(*) - returned AS censored
    FROM dormancy_spells AS s
    GROUP BY days_dormant
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY days_dormant) AS still_dormant
FROM lengths
