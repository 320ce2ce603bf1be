SELECT measure_code, condition_name, count(*) AS reported,
       (sum(expected)::BIGINT * 10 // nullif(count(expected), 0) * 0.00001)::DECIMAL(7,4) AS avg_expected_rate,
       min(excess_readmission_ratio) AS min_ratio, max(excess_readmission_ratio) AS max_ratio,
       stddev_samp(excess_readmission_ratio) AS stddev_ratio
FROM (SELECT *, expected_readmission_rate * 10000 AS expected FROM facts WHERE is_reported)
GROUP BY ALL
