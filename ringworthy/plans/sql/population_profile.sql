SELECT true_profile, count(*) AS customers,
       (2000 * customers + any_value(everyone)) // (2 * any_value(everyone)) / 10 AS pct
FROM (SELECT *, count(*) OVER () AS everyone FROM bank_customers)
GROUP BY true_profile
