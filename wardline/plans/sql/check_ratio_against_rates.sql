SELECT record_id, facility_id, measure_id, excess_readmission_ratio,
       (predicted * 100000 // nullif(expected, 0) * 0.00001)::DECIMAL(12,4) AS implied_ratio
FROM (SELECT *, (COLUMNS('(.*)_readmission_rate') * 10000)::BIGINT AS "\1" FROM records)
WHERE ticks + predicted + expected IS NOT NULL AND coalesce(abs(implied_ratio - excess_readmission_ratio) > 0.001, true)
