SELECT national_rank, worst.facility_id, facility_name, city, state, hospital_type,
       condition_name AS worst_condition, excess_readmission_ratio AS worst_excess_ratio, own.*
FROM worst_facts AS worst, LATERAL (
    SELECT (sum(ticks)::BIGINT * 10 // nullif(count(ticks), 0) * 0.00001)::DECIMAL(7,4) AS avg_excess_ratio,
           count(ticks) AS reported_measures, count(*) FILTER (is_penalized) AS penalized_measures
    FROM facts WHERE facts.facility_id = worst.facility_id
) AS own
WHERE national_rank <= 25
