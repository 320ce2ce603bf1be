SELECT measure_code, condition_name, count(*) AS results, count(ticks) AS reported,
       count(*) FILTER (is_suppressed) AS suppressed, count(number_of_readmissions) AS counted,
       (suppressed * 100000 // nullif(reported, 0) * 0.00001)::DECIMAL(18,4) AS suppression_share,
       (counted * 100000 // nullif(count(*), 0) * 0.00001)::DECIMAL(7,4) AS counted_share,
       ((count(*) - reported) * 100000 // nullif(count(*), 0) * 0.00001)::DECIMAL(7,4) AS unreported_share
FROM facts
GROUP BY measure_code, condition_name
