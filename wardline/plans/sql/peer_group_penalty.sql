WITH peers AS (
    SELECT facility_id,
           (5 * (row_number() OVER (ORDER BY dual_eligible_share, facility_id) - 1) // count(*) OVER () + 1)::INT
               AS peer_group
    FROM worst_facts WHERE dual_eligible_share BETWEEN 0 AND 1
)
SELECT line_no, facility_id, measure_code, excess_readmission_ratio, peer_group,
       (median(ticks) OVER (PARTITION BY peer_group, measure_code) / 10000)::DECIMAL(8,5) AS peer_median,
       excess_readmission_ratio > peer_median AS above_peers, is_penalized
FROM facts JOIN peers USING (facility_id)
WHERE is_reported
