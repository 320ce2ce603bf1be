SELECT measure_id, count(number_of_readmissions) AS counted, count(*) FILTER (is_suppressed) AS suppressed,
       count(*) FILTER (number_of_readmissions > 0 AND number_of_readmissions < 11) AS small_readmissions,
       count(*) FILTER (number_of_discharges > 0 AND number_of_discharges < 11) AS small_discharges,
       CASE WHEN small_readmissions > 0 THEN 'FAIL' WHEN small_discharges > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM feed
GROUP BY measure_id
