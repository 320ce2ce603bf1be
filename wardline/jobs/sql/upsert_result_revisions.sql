WITH contents AS (
    SELECT facility_id, measure_id, start_date, count(*) AS sides,
           count(DISTINCT (end_date, number_of_discharges, number_of_readmissions, ticks, predicted_readmission_rate,
                           expected_readmission_rate, footnote, is_suppressed)) AS versions
    FROM (SELECT * FROM first_facts UNION ALL SELECT * FROM latest_records)
    GROUP BY ALL
)
SELECT facility_id, measure_id, start_date, end_date, COLUMNS('^number_of'), COLUMNS('_readmission_rat'),
       footnote, is_suppressed, is_reported,
       CASE WHEN NOT from_feed THEN 'kept' WHEN sides = 1 THEN 'inserted'
            WHEN versions = 1 THEN 'unchanged' ELSE 'updated' END AS merge_action,
       record_id
FROM history JOIN contents USING (facility_id, measure_id, start_date)
