SELECT row_number() OVER (ORDER BY penalty_rate DESC, state NULLS LAST) AS state_rank, *,
       reported_results < 50 AS is_thin
FROM (SELECT state, count(*) AS reported_results, count(*) FILTER (is_penalized) AS penalized_results,
             (penalized_results * 100000 // nullif(reported_results, 0) * 0.00001)::DECIMAL(7,4) AS penalty_rate
      FROM facts WHERE is_reported GROUP BY state)
