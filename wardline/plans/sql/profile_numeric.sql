WITH numbers AS (
    SELECT column_name, try_cast(regexp_extract(cell, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS value
    FROM result_feed UNPIVOT (cell FOR column_name IN (COLUMNS('^number_of|_readmission_rat')))
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (DESCRIBE result_feed) LEFT JOIN numbers USING (column_name)
WHERE regexp_matches(column_name, '^number_of|_readmission_rat')
GROUP BY column_name
