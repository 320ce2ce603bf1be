SELECT *, count(*) AS row_count,
       translate(result_value, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') IS NOT DISTINCT FROM
           translate(facility_value, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS is_cosmetic
FROM (SELECT facility_id, unnest(['facility_name', 'state']) AS column_name,
             unnest([r.facility_name, r.state]) AS result_value, unnest([f.facility_name, f.state]) AS facility_value
      FROM results AS r JOIN facilities AS f USING (facility_id))
WHERE result_value IS NOT NULL AND result_value IS DISTINCT FROM facility_value
GROUP BY ALL
