SELECT state, count(*) AS reported_results,
       (sum(ticks)::BIGINT * 10 // nullif(count(ticks), 0) * 0.00001)::DECIMAL(7,4) AS avg_excess_ratio,
       count(weight) AS weighted_results, coalesce(sum(weight), 0)::BIGINT AS total_discharges,
       ((sum(ticks * weight) * 10 // sum(weight))::BIGINT * 0.00001)::DECIMAL(7,4) AS weighted_excess_ratio,
       ((sum(is_penalized::INT * weight) * 100000 // sum(weight))::BIGINT * 0.00001)::DECIMAL(7,4)
           AS weighted_penalty_rate
FROM (SELECT *, CASE WHEN number_of_discharges > 0 THEN number_of_discharges END AS weight FROM facts WHERE is_reported)
GROUP BY state
