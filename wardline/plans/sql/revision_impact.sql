SELECT facility_id, measure_id, start_date,
       stored.excess_readmission_ratio AS old_ratio, sent.excess_readmission_ratio AS new_ratio,
       CASE WHEN NOT stored.is_penalized THEN 'entered' WHEN NOT sent.is_penalized THEN 'left' ELSE 'moved' END
           AS change_type,
       sent.record_id
FROM first_facts AS stored JOIN latest_records AS sent USING (facility_id, measure_id, start_date)
WHERE (stored.is_penalized OR sent.is_penalized) AND stored.ticks IS DISTINCT FROM sent.ticks
