SELECT seen.*, condition_name
FROM (SELECT DISTINCT measure_id, regexp_extract(measure_id, '(?s)^(?:READM-30-)?(.*?)(?:-HRRP)?$', 1) AS measure_code
      FROM results WHERE measure_id IS NOT NULL) AS seen
LEFT JOIN measures USING (measure_code)
