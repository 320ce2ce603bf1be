SELECT CASE WHEN from_feed THEN 'result_feed' ELSE 'readmission_results' END AS source_table, line_no, record_id,
       timezone('UTC', received_at)::DATE AS received_date,
       facility_id, measure_id, start_date, excess_readmission_ratio,
       EXISTS (SELECT 1 FROM hospitals AS h WHERE h.facility_id IS NOT DISTINCT FROM r.facility_id) AS is_listed
FROM all_results AS r
