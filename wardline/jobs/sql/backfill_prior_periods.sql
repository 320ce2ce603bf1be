SELECT start_date, measure_id, if(from_feed, 'backfill', 'current') AS origin, count(*) AS row_count,
       count(ticks) AS reported, count(*) FILTER (is_penalized) AS penalized,
       coalesce(sum(excess_readmission_ratio), 0)::DECIMAL(22,4) AS ratio_sum
FROM (SELECT * FROM results WHERE is_loadable
      UNION ALL
      SELECT * FROM latest_records ANTI JOIN facts USING (start_date))
GROUP BY ALL
