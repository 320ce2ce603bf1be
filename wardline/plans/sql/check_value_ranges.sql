SELECT measure_id, rule_name, count(value) AS checked,
       count(*) FILTER (value < 0 OR (rule_name = 'ratio' AND value = 0)
                        OR (rule_name IN ('predicted', 'expected') AND value > 100)) AS violations,
       min(value) AS min_value, max(value) AS max_value, CASE violations WHEN 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT measure_id, unnest(['ratio', 'predicted', 'expected', 'discharges', 'margin']) AS rule_name,
             unnest([exact_ratio, exact_predicted, exact_expected, number_of_discharges,
                     number_of_discharges::DOUBLE - number_of_readmissions]) AS value
      FROM feed)
GROUP BY measure_id, rule_name
