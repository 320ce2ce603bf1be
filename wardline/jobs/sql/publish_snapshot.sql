WITH attempts AS (
    SELECT from_feed::INT + 1 AS attempt_no, published,
           max(from_feed::INT + 1) FILTER (published) OVER (ORDER BY from_feed) AS visible_attempt
    FROM load_attempts
),
sizes AS (
    SELECT from_feed::INT + 1 AS visible_attempt,
           [count(DISTINCT facility_id), count(DISTINCT measure_id), count(measure_id)] AS sizes
    FROM (SELECT from_feed, facility_id, measure_id FROM all_results
          UNION ALL
          SELECT from_feed, facility_id, NULL FROM all_hospitals)
    GROUP BY from_feed
)
SELECT attempt_no, unnest(['dim_facility', 'dim_measure', 'fact_readmission']) AS table_name, published,
       visible_attempt, unnest(coalesce(sizes, [0, 0, 0])) AS visible_rows
FROM attempts LEFT JOIN sizes USING (visible_attempt)
