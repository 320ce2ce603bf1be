SELECT data_set, object_key, count(line_id) AS line_count,
       coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS byte_count,
       if(object_key IS NULL, 'missing', 'fetched') AS status
FROM unnest(['results', 'hospitals']) AS wanted(data_set)
LEFT JOIN landing_lines ON object_key LIKE 'raw/' || data_set || '/%.csv'
GROUP BY data_set, object_key
