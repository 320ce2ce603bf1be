WITH sized AS (
    SELECT *, CASE WHEN number_of_discharges > 0
                   THEN (predicted_readmission_rate - expected_readmission_rate)::DECIMAL(30,4)
                        * number_of_discharges * 0.01 END AS patients
    FROM facts WHERE is_reported
)
SELECT state, count(patients) AS sized_results,
       coalesce(sum(number_of_discharges) FILTER (patients IS NOT NULL), 0)::BIGINT AS total_discharges,
       coalesce(sum(patients) FILTER (patients > 0), 0)::DECIMAL(18,4) AS excess_readmissions,
       coalesce(sum(patients), 0)::DECIMAL(18,4) AS net_readmissions
FROM sized
GROUP BY state
