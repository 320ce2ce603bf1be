SELECT condition_name AS worst_condition, count(*) AS facilities,
       (count(*) * 100000 // nullif((sum(count(*)) OVER ())::BIGINT, 0) * 0.00001)::DECIMAL(7,4) AS share,
       max(excess_readmission_ratio) AS highest_ratio
FROM worst_facts
WHERE national_rank <= 25
GROUP BY condition_name
