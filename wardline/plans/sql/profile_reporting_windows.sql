SELECT start_date, end_date, count(*) AS row_count, count(DISTINCT facility_id) AS facilities,
       coalesce(start_date < end_date, false) AS is_valid,
       format('{} to {} ({:,} rows)', coalesce(start_date::TEXT, 'unknown'), coalesce(end_date::TEXT, 'unknown'),
              count(*)) AS detail
FROM feed
GROUP BY start_date, end_date
