-- uses: segment_backfill
WITH observed AS (
    SELECT as_of_date,
           unnest(['days_since_last_txn', 'txn_recent', 'activity_ratio', 'inflow_ratio'])
               AS feature,
           unnest([days_since_last_txn, txn_recent, activity_ratio, inflow_ratio]) AS x
    FROM segment_backfill
),
weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY as_of_date, feature) AS weight
    FROM observed
    WHERE x IS NOT NULL
),
against_first AS (
    SELECT * FROM weighted
    UNION ALL
    SELECT later.as_of_date, feature, x, -weight
    FROM weighted JOIN (SELECT DISTINCT as_of_date, feature FROM weighted) AS later USING (feature)
    WHERE weighted.as_of_date = '2025-10-31'
),
gaps AS (
    SELECT as_of_date, feature, round(max(abs(gap)), 11) AS max_gap
    FROM (SELECT *, sum(weight) OVER (PARTITION BY as_of_date, feature ORDER BY x) AS gap
          FROM against_first)
    GROUP BY ALL
    HAVING min(weight) < 0
)
SELECT as_of_date, feature, count(x) AS customers, count(*) - count(x) AS missing,
       avg(x) AS mean_value, max_gap
FROM observed LEFT JOIN gaps USING (as_of_date, feature)
GROUP BY ALL
