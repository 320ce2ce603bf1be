WITH cards AS (
    SELECT facility_id, facility_name, state,
           max(ratio) FILTER (measure_code = 'AMI') AS ratio_ami,
           max(ratio) FILTER (measure_code = 'CABG') AS ratio_cabg,
           max(ratio) FILTER (measure_code = 'COPD') AS ratio_copd,
           max(ratio) FILTER (measure_code = 'HF') AS ratio_hf,
           max(ratio) FILTER (measure_code = 'HIP-KNEE') AS ratio_hip_knee,
           max(ratio) FILTER (measure_code = 'PN') AS ratio_pn,
           count(ratio)::INT AS reported_measures, (count(*) FILTER (ratio > 1))::INT AS penalized_measures,
           (sum(ticks)::BIGINT * 10 // nullif(count(ticks), 0) * 0.00001)::DECIMAL(7,4) AS avg_excess_ratio
    FROM facilities
    LEFT JOIN (SELECT facility_id, measure_code, max(excess_readmission_ratio) AS ratio, max(ticks) AS ticks
               FROM facts GROUP BY ALL) USING (facility_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (below, rated), (below * 100000 // nullif(rated, 0) * 0.00001)::DECIMAL(7,4) AS national_percentile
FROM (SELECT *, count(avg_excess_ratio) OVER () AS rated,
             if(reported_measures > 0, rank() OVER (ORDER BY avg_excess_ratio NULLS LAST) - 1, NULL) AS below
      FROM cards)
