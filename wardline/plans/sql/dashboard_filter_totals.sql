SELECT ['state_measure', 'state', 'measure', 'national'][grouping(state, measure_code) + 1] AS total_level,
       state, measure_code, count(*) AS results, count(ticks) AS reported_results,
       count(*) FILTER (is_penalized) AS penalized_results,
       count(DISTINCT facility_id) FILTER (is_reported) AS facilities_with_results,
       (sum(ticks)::BIGINT * 10 // nullif(count(ticks), 0) * 0.00001)::DECIMAL(7,4) AS avg_excess_ratio,
       (penalized_results * 100000 // nullif(reported_results, 0) * 0.00001)::DECIMAL(7,4) AS penalty_rate
FROM facts
GROUP BY CUBE (state, measure_code)
