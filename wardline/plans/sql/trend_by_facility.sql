SELECT * EXCLUDE (streaks), (last_ratio - first_ratio)::DECIMAL(8,4) AS ratio_change,
       length(list_max(streaks))::INT AS longest_streak, length(streaks[-1])::INT AS current_streak
FROM (SELECT facility_id, measure_code, count(*)::INT AS windows,
             (count(*) FILTER (is_penalized))::INT AS penalized_windows,
             arg_min(excess_readmission_ratio, start_date) AS first_ratio,
             arg_max(excess_readmission_ratio, start_date) AS last_ratio,
             split(string_agg(if(is_penalized, 'x', ' '), '' ORDER BY start_date), ' ') AS streaks
      FROM history WHERE is_reported GROUP BY ALL)
