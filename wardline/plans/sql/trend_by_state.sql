WITH yearly AS (
    SELECT facilities.state, start_date, count(*) AS reported_results,
           count(*) FILTER (is_penalized) AS penalized_results,
           (sum(ticks)::BIGINT * 10 // nullif(count(ticks), 0) * 0.00001)::DECIMAL(7,4) AS avg_excess_ratio,
           (penalized_results * 100000 // nullif(reported_results, 0) * 0.00001)::DECIMAL(7,4) AS penalty_rate
    FROM history LEFT JOIN facilities USING (facility_id)
    WHERE is_reported
    GROUP BY facilities.state, start_date
)
SELECT later.*, (later.penalty_rate - earlier.penalty_rate)::DECIMAL(7,4) AS rate_change
FROM yearly AS later
LEFT JOIN yearly AS earlier
  ON later.state IS NOT DISTINCT FROM earlier.state AND year(later.start_date) = year(earlier.start_date) + 1
 AND strftime(later.start_date, '%m%d') = strftime(earlier.start_date, '%m%d')
