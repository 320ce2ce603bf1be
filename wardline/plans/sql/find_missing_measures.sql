SELECT facility_id, start_date, len(sent) AS measures,
       (SELECT string_agg(measure_code, ',' ORDER BY measure_code) FROM measures
        WHERE NOT list_contains(sent, measure_code)) AS missing_codes
FROM (SELECT facility_id, start_date, list(measure_code) AS sent FROM history GROUP BY ALL)
WHERE len(sent) < 6
