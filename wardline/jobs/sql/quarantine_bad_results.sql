SELECT record_id, delivery_id, concat_ws(',',
           CASE WHEN has_malformed THEN 'malformed' END,
           CASE WHEN facility_id IS NULL THEN 'facility' END,
           CASE WHEN measure_code IS NULL THEN 'measure' END,
           CASE WHEN coalesce(start_date >= end_date, true) THEN 'window' END,
           CASE WHEN buckets <> 1 THEN 'bucket' END,
           CASE WHEN is_reported AND exact_predicted + exact_expected IS NULL THEN 'incomplete' END,
           CASE WHEN ticks <= 0 THEN 'ratio' END,
           CASE WHEN predicted_readmission_rate NOT BETWEEN 0 AND 100
                  OR expected_readmission_rate NOT BETWEEN 0 AND 100 THEN 'rate' END,
           CASE WHEN number_of_discharges < 0 THEN 'discharges' END,
           CASE WHEN number_of_readmissions > number_of_discharges THEN 'readmissions' END) AS reasons
FROM records LEFT JOIN measures USING (measure_id)
WHERE reasons <> ''
