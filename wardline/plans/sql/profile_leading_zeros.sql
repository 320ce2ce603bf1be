WITH cells AS (
    SELECT from_feed, column_name, cell, nullif(regexp_extract(cell, '^[0-9]+$'), '') AS digits
    FROM hospital_text UNPIVOT (cell FOR column_name IN (facility_id, zip_code))
)
SELECT table_name, column_name, count(digits) AS digit_cells, count(cell) - count(digits) AS other_cells,
       count(*) FILTER (digits LIKE '0_%') AS changed_cells,
       count(DISTINCT digits) - count(DISTINCT ltrim(digits, '0')) AS merged_values
FROM (SELECT *, unnest(['facility_id', 'zip_code']) AS column_name
      FROM (VALUES ('hospital_info', false), ('hospital_feed', true)) AS sources(table_name, from_feed))
LEFT JOIN cells USING (from_feed, column_name)
GROUP BY table_name, column_name
