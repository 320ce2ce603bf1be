SELECT facility_id, facility_name, city, state, measure_code, condition_name,
       excess_readmission_ratio, number_of_readmissions, is_suppressed
FROM facts
WHERE is_penalized AND measure_code IN ('HF', 'HIP-KNEE') AND state IN ('BD', 'ZW', 'QV')
