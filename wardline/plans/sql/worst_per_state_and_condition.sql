SELECT state, measure_code,
       (row_number() OVER (PARTITION BY state, measure_code ORDER BY max(ticks) DESC, facility_id))::INT AS group_rank,
       facility_id, facility_name, max(excess_readmission_ratio) AS excess_readmission_ratio
FROM facts
WHERE is_reported
GROUP BY state, measure_code, facility_id, facility_name
QUALIFY group_rank <= 25
