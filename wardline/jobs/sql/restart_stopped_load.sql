SELECT run_no, table_name, if(run_no = 1, 0, size) AS row_count, if(run_no = 1, 0, keys) AS distinct_keys
FROM (SELECT 'dim_facility' AS table_name, count(*) AS size, count(*) AS keys FROM facilities
      UNION ALL
      SELECT 'dim_measure', count(DISTINCT measure_id), count(DISTINCT measure_id) FROM facts
      UNION ALL
      SELECT 'fact_readmission', count(*), count(DISTINCT (facility_id, measure_id, start_date)) FROM facts),
     unnest([1, 2, 3]) AS runs(run_no)
