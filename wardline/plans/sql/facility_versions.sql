WITH counted AS (
    SELECT *, (facility_name, state, hospital_type, hospital_ownership, overall_rating) AS tracked
    FROM hospital_updates
    WHERE facility_id IS NOT NULL AND issued_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY facility_id, issued_at ORDER BY record_id DESC) = 1
),
starts AS (
    SELECT * FROM counted
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY facility_id ORDER BY issued_at)
)
SELECT facility_id, (row_number() OVER in_time)::INT AS version_no,
       facility_name, state, hospital_type, hospital_ownership, overall_rating,
       timezone('UTC', issued_at) AS valid_from, timezone('UTC', lead(issued_at) OVER in_time) AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY facility_id ORDER BY issued_at)
