WITH stored AS (SELECT * EXCLUDE (dual_eligible_share) FROM facilities),
sent AS (
    SELECT facility_id, facility_name, city, state, zip_code, county, hospital_type, hospital_ownership,
           emergency_services, overall_rating, 'hospital_info' AS record_source
    FROM hospital_updates
    WHERE facility_id || facility_name || state IS NOT NULL AND NOT has_bad_rating
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY issued_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT sent.*, CASE WHEN stored.facility_id IS NULL THEN 'inserted'
                    WHEN stored.record_source = 'hrrp_fallback' THEN 'promoted'
                    WHEN sent IS NOT DISTINCT FROM stored THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM sent LEFT JOIN stored ON sent.facility_id = stored.facility_id
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN sent USING (facility_id)
