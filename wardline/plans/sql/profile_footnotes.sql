SELECT footnote, count(*) AS row_count, count(ticks) AS reported_rows,
       count(*) FILTER (is_suppressed) AS suppressed_rows
FROM results
GROUP BY footnote
