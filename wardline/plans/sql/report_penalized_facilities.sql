SELECT facility_id, facility_name, city, state, hospital_type, record_source, measure_code, condition_name,
       COLUMNS('_readmission_rat'), COLUMNS('^number_of'), is_suppressed
FROM facts
WHERE is_penalized
