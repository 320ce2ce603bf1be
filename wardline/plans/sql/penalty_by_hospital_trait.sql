SELECT trait, trait_value, count(DISTINCT facility_id) AS facilities, count(*) AS reported_results,
       count(*) FILTER (is_penalized) AS penalized_results,
       (sum(ticks)::BIGINT * 10 // nullif(count(ticks), 0) * 0.00001)::DECIMAL(7,4) AS avg_excess_ratio,
       (penalized_results * 100000 // nullif(reported_results, 0) * 0.00001)::DECIMAL(7,4) AS penalty_rate
FROM (SELECT *, unnest(['hospital_type', 'hospital_ownership', 'emergency_services', 'overall_rating']) AS trait,
             unnest([hospital_type, hospital_ownership, emergency_services::TEXT, overall_rating::TEXT]) AS trait_value
      FROM facts WHERE is_reported)
GROUP BY trait, trait_value
