WITH states AS (
    SELECT state, count(*) AS n, count(*) FILTER (is_penalized) AS k, 1.96::DOUBLE AS z
    FROM facts WHERE is_reported GROUP BY state
)
SELECT state, n AS reported_results, k AS penalized_results,
       if(k = 0, 0, (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z)) AS rate_low,
       if(k = n, 1, (k + z * z / 2 + z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z)) AS rate_high,
       CASE WHEN rate_low > sum(k) OVER () / sum(n) OVER () THEN 'above'
            WHEN rate_high < sum(k) OVER () / sum(n) OVER () THEN 'below' ELSE 'unclear' END AS verdict
FROM states
