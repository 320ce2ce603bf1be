WITH versions AS (
    SELECT * FROM hospital_updates WHERE issued_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY facility_id, issued_at ORDER BY record_id DESC) = 1
)
SELECT r.record_id, r.facility_id,
       CASE WHEN v.record_id IS NOT NULL THEN 'feed' WHEN f.facility_id IS NOT NULL THEN 'file' ELSE 'none' END
           AS hospital_source,
       v.record_id AS hospital_record_id,
       if(v.record_id IS NULL, f.hospital_ownership, v.hospital_ownership) AS hospital_ownership,
       if(v.record_id IS NULL, f.overall_rating, v.overall_rating) AS overall_rating
FROM records AS r
ASOF LEFT JOIN versions AS v ON r.facility_id = v.facility_id AND r.issued_at >= v.issued_at
LEFT JOIN facilities AS f ON r.facility_id = f.facility_id AND f.record_source = 'hospital_info'
WHERE r.is_loadable
