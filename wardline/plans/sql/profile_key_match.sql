WITH forms AS (
    SELECT is_hospital, from_feed, coalesce('=' || facility_id, 'none') AS as_text,
           regexp_replace(as_text, '^=0*([0-9]+)$', '=\1') AS as_number
    FROM (SELECT false AS is_hospital, from_feed, facility_id FROM all_results
          UNION ALL
          SELECT true, NULL, facility_id FROM hospitals)
),
matches AS (
    SELECT table_name, key_mode, count(as_text) AS row_count,
           count(*) FILTER (CASE key_mode
               WHEN 'text' THEN as_text IN (SELECT as_text FROM forms WHERE is_hospital)
               WHEN 'results_numeric' THEN as_number IN (SELECT as_text FROM forms WHERE is_hospital)
               ELSE as_number IN (SELECT as_number FROM forms WHERE is_hospital) END) AS matched_rows
    FROM (VALUES ('readmission_results', false), ('result_feed', true)) AS sources(table_name, from_feed)
    LEFT JOIN forms USING (from_feed), unnest(['text', 'results_numeric', 'both_numeric']) AS modes(key_mode)
    GROUP BY table_name, key_mode
)
SELECT *, (matched_rows * 100000 // nullif(row_count, 0) * 0.00001)::DECIMAL(7,4) AS match_rate FROM matches
