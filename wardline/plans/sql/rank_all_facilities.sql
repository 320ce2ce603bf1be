SELECT facility_id, state, measure_code AS worst_measure_code, excess_readmission_ratio AS worst_excess_ratio,
       national_rank, row_number() OVER (PARTITION BY state ORDER BY ticks DESC, facility_id) AS state_rank
FROM worst_facts
