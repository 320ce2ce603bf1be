WITH statuses AS (
    SELECT *, strftime(start_date, '%m%d') AS day_of_year,
           CASE WHEN is_penalized THEN 'penalized' WHEN is_reported THEN 'clear' ELSE 'unreported' END AS status
    FROM history
)
SELECT *, (pairs * 100000 // nullif((sum(pairs) OVER same_start)::BIGINT, 0) * 0.00001)::DECIMAL(7,4) AS share
FROM (SELECT measure_code, later.start_date, earlier.status AS from_status, later.status AS to_status, count(*) AS pairs
      FROM statuses AS later JOIN statuses AS earlier USING (facility_id, measure_code, day_of_year)
      WHERE year(later.start_date) = year(earlier.start_date) + 1
      GROUP BY ALL)
WINDOW same_start AS (PARTITION BY measure_code, start_date, from_status)
