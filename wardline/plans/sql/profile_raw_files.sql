WITH cells AS (
    SELECT 'readmission_results' AS table_name, column_name, cell
    FROM readmission_results UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'hospital_info', column_name, cell
    FROM hospital_info UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
),
listed AS (
    SELECT 'readmission_results' AS table_name, column_name, row_number() OVER () - 1 AS column_no
    FROM (DESCRIBE readmission_results)
    UNION ALL
    SELECT 'hospital_info', column_name, row_number() OVER () - 1 FROM (DESCRIBE hospital_info)
)
SELECT table_name, column_name, column_no::INT AS column_no, count(is_row) AS row_count,
       count(is_row) - count(text) AS missing_count, count(DISTINCT text) AS distinct_count,
       CASE WHEN count(text) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(text, ' *[+-]?[0-9]+ *')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'float'
            ELSE 'text' END AS inferred_type
FROM listed
LEFT JOIN (SELECT *, true AS is_row, CASE WHEN NOT list_contains(missing, cell) THEN cell END AS text
           FROM cells, tokens) USING (table_name, column_name)
WHERE column_no > 0
GROUP BY table_name, column_name, column_no
