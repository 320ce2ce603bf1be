SELECT object_name, published, CASE WHEN published THEN size END AS row_count
FROM (SELECT (SELECT count(*) FROM facilities) AS dim_facility,
             count(DISTINCT measure_id) AS dim_measure,
             count(*) AS fact_readmission,
             count(*) FILTER (is_penalized) AS vw_penalized_facilities,
             count(DISTINCT [state]) FILTER (is_reported) AS vw_state_summary,
             least(25, count(DISTINCT facility_id) FILTER (is_reported)) AS vw_worst_25_facilities,
             count(DISTINCT measure_id) AS vw_national_measure_summary
      FROM facts) UNPIVOT (size FOR object_name IN (COLUMNS(*))), load_attempts
WHERE NOT from_feed
