SELECT count(*) AS results, count(DISTINCT facility_id) AS facilities, count(ticks) AS reported,
       count(*) FILTER (is_suppressed) AS suppressed, count(*) - count(ticks) AS not_reported,
       count(*) FILTER (is_penalized) AS penalized,
       (sum(ticks)::BIGINT * 10 // nullif(count(ticks), 0) * 0.00001)::DECIMAL(7,4) AS avg_excess_ratio,
       (penalized * 100000 // nullif(reported, 0) * 0.00001)::DECIMAL(7,4) AS penalty_rate
FROM facts
