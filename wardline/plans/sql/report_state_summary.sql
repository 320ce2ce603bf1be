SELECT state, count(DISTINCT facility_id) AS facilities_with_results,
       count(ticks) AS reported_results, count(*) FILTER (is_penalized) AS penalized_results,
       (sum(ticks)::BIGINT * 10 // nullif(count(ticks), 0) * 0.00001)::DECIMAL(7,4) AS avg_excess_ratio,
       (penalized_results * 100000 // nullif(reported_results, 0) * 0.00001)::DECIMAL(7,4) AS penalty_rate
FROM facts
WHERE is_reported
GROUP BY state
