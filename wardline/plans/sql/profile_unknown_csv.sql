WITH split AS (
    SELECT object_key, line_text, is_header,
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
               [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM (SELECT *, line_id = min(line_id) OVER (PARTITION BY object_key) AS is_header,
                 CASE WHEN is_header AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END AS text
          FROM landing_lines WHERE ends_with(object_key, '.csv'))
),
named_columns AS (
    SELECT object_key, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name, len(fields) AS width
    FROM split WHERE is_header
),
every_cell AS (
    SELECT object_key, column_no,
           CASE WHEN NOT list_contains(missing, fields[column_no]) THEN fields[column_no] END AS cell,
           CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN trim(cell) END AS whole,
           CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN trim(cell)::DOUBLE END AS number,
           year(try_strptime(regexp_extract(cell, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'), '%m/%d/%Y')) >= 1900 AS is_date
    FROM split JOIN named_columns USING (object_key), tokens
    WHERE NOT is_header AND line_text <> '' AND len(fields) <= width
),
commonest AS (
    SELECT object_key, column_no, list(cell ORDER BY times DESC, cell)[:10] AS texts,
           list(times ORDER BY times DESC, cell)[:10] AS counts
    FROM (SELECT object_key, column_no, cell, count(*) AS times FROM every_cell WHERE cell IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
figures AS (
    SELECT object_key, column_no, column_name,
           CASE count(cell) WHEN 0 THEN 'empty'
                WHEN count(try_cast(whole AS BIGINT)) THEN 'integer'
                WHEN count(try_cast(whole AS DECIMAL(38))) THEN 'long integer'
                WHEN count(*) FILTER (abs(number) < 1e38) THEN 'float'
                WHEN count(*) FILTER (is_date) THEN 'date'
                WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean' ELSE 'text' END AS inferred_type,
           count(every_cell.column_no) AS row_count, row_count - count(cell) AS missing_count,
           count(number) AS number_count, avg(number) AS mean_value, stddev_samp(number) AS stddev_value,
           min(number) AS min_value, quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
           quantile_cont(number, 0.75) AS p75, max(number) AS max_value
    FROM named_columns LEFT JOIN every_cell USING (object_key, column_no)
    GROUP BY object_key, column_no, column_name
)
SELECT object_key, column_no, column_name, inferred_type, row_count, missing_count,
       coalesce(texts, []) AS top_values, coalesce(counts, []) AS top_counts,
       number_count, mean_value, stddev_value, min_value, p25, p50, p75, max_value
FROM figures LEFT JOIN commonest USING (object_key, column_no)
