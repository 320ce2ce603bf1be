SELECT odd.measure_id, measure_code,
       CASE WHEN odd.measure_id IS NULL THEN 'missing' WHEN condition_name IS NULL THEN 'unknown' ELSE 'alias' END
           AS problem,
       count(*) AS row_count, min(record_id) AS first_record_id
FROM (SELECT *, regexp_extract(measure_id, '(?s)^(?:READM-30-)?(.*?)(?:-HRRP)?$', 1) AS measure_code
      FROM feed ANTI JOIN measures USING (measure_id)) AS odd
LEFT JOIN measures USING (measure_code)
GROUP BY ALL
