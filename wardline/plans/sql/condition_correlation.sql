WITH highest AS (SELECT facility_id, measure_code, max(ticks) AS ticks FROM facts WHERE is_reported GROUP BY ALL)
SELECT a.measure_code AS code_a, b.measure_code AS code_b, count(*) AS facilities,
       CASE WHEN min(a.ticks) < max(a.ticks) AND min(b.ticks) < max(b.ticks) THEN corr(a.ticks, b.ticks) END
           AS correlation
FROM highest AS a JOIN highest AS b ON a.facility_id = b.facility_id AND a.measure_code < b.measure_code
GROUP BY ALL
