SELECT facility_id, measure_id, start_date, count(*) AS stored_rows,
       count(DISTINCT record_id) AS records, count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT (end_date, number_of_discharges, number_of_readmissions, ticks, predicted_readmission_rate,
                       expected_readmission_rate, footnote, is_suppressed)) AS versions,
       first(record_id ORDER BY issued_at DESC NULLS LAST, record_id DESC) AS latest_record_id
FROM feed
GROUP BY ALL
HAVING count(*) > 1
