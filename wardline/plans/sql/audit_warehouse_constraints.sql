WITH candidates AS (
    SELECT DISTINCT measure_id, regexp_extract(measure_id, '(?s)^(?:READM-30-)?(.*?)(?:-HRRP)?$', 1) AS code
    FROM feed WHERE measure_id IS NOT NULL
),
strangers AS (SELECT * FROM candidates WHERE code NOT IN (SELECT measure_code FROM measures))
SELECT *, violations = 0 AS holds
FROM (
    SELECT 'facility_pk' AS constraint_name, count(*) AS violations
    FROM (SELECT 1 FROM hospital_updates QUALIFY count(facility_id) OVER (PARTITION BY facility_id) <> 1)
    UNION ALL SELECT 'facility_not_null', count(*) FROM hospital_updates WHERE facility_name IS NULL OR state IS NULL
    UNION ALL SELECT 'rating_check', count(*) FROM hospital_updates WHERE overall_rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'measure_not_null', count(*) FROM strangers
    UNION ALL SELECT 'measure_code_unique', count(*)
              FROM (SELECT 1 FROM candidates QUALIFY count(*) OVER (PARTITION BY code) > 1)
    UNION ALL SELECT 'fact_pk', count(*)
              FROM (SELECT 1 FROM feed QUALIFY count(facility_id || measure_id || start_date)
                                               OVER (PARTITION BY facility_id, measure_id, start_date) <> 1)
    UNION ALL SELECT 'fact_not_null', count(*) - count(facility_id || measure_id || start_date || end_date) FROM feed
    UNION ALL SELECT 'fact_facility_fk', count(facility_id) FROM feed ANTI JOIN hospital_updates USING (facility_id)
    UNION ALL SELECT 'fact_measure_fk', count(*) FROM feed SEMI JOIN strangers USING (measure_id)
)
