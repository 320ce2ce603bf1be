WITH cells AS (
    SELECT 'result_feed' AS table_name, column_name, cell_text
    FROM result_feed UNPIVOT INCLUDE NULLS (
        cell_text FOR column_name IN (COLUMNS(* EXCLUDE (record_id, delivery_id, issued_at, received_at))))
    UNION ALL
    SELECT 'hospital_feed', column_name, cell_text
    FROM hospital_feed UNPIVOT INCLUDE NULLS (
        cell_text FOR column_name IN (COLUMNS(* EXCLUDE (record_id, issued_at, received_at))))
),
judged AS (
    SELECT *, regexp_extract(cell_text, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS whole,
           CASE WHEN column_name ^@ 'number_of' THEN try_cast(whole AS INTEGER) IS NULL
                WHEN column_name IN ('footnote', 'overall_rating') THEN try_cast(whole AS SMALLINT) IS NULL
                WHEN regexp_matches(column_name, '_readmission_rat|_share') THEN
                    try_cast(regexp_extract(cell_text, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(7,4)) IS NULL
                WHEN ends_with(column_name, '_date') THEN coalesce(year(try_strptime(
                    regexp_extract(cell_text, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'), '%m/%d/%Y')) < 1900, true)
           END AS is_unreadable
    FROM cells
)
SELECT table_name, column_name, cell_text,
       CASE WHEN cell_text IS NULL OR list_contains(missing, cell_text) THEN 'missing'
            WHEN column_name = 'number_of_readmissions' AND cell_text = 'Too Few to Report' THEN 'sentinel'
            WHEN column_name = 'overall_rating' AND cell_text = 'Not Available' THEN 'sentinel'
            WHEN is_unreadable THEN 'malformed' END AS cell_class,
       count(*) AS row_count
FROM judged, tokens
WHERE cell_class IS NOT NULL
GROUP BY ALL
