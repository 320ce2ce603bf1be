SELECT delivery_id, count(*) AS row_count,
       count(*) FILTER (NOT is_loadable) AS bad_rows,
       count(*) FILTER (buckets <> 1) AS bucket_violations,
       count(*) - count(DISTINCT [facility_id, measure_id]) AS surplus_rows,
       count(*) FILTER (is_reported AND (exact_predicted IS NULL OR exact_expected IS NULL)) AS incomplete_rows,
       count(*) FILTER (ticks <= 0 OR number_of_discharges < 0 OR number_of_readmissions > number_of_discharges
                        OR predicted_readmission_rate NOT BETWEEN 0 AND 100
                        OR expected_readmission_rate NOT BETWEEN 0 AND 100) AS range_violations,
       count(*) - count(is_listed) AS orphan_rows,
       count(DISTINCT [start_date, end_date]) = 1 AND coalesce(bool_and(start_date < end_date), false) AS window_ok,
       CASE WHEN NOT window_ok OR bad_rows + bucket_violations + surplus_rows + incomplete_rows + range_violations > 0
            THEN 'FAIL' WHEN orphan_rows > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM feed
LEFT JOIN (SELECT DISTINCT facility_id AS id, true AS is_listed FROM hospitals) ON facility_id IS NOT DISTINCT FROM id
GROUP BY delivery_id
