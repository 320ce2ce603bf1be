WITH files AS (
    SELECT *, CASE WHEN object_key ^@ 'raw/results/'
        THEN ['Facility Name', 'Facility ID', 'State', 'Measure Name', 'Number of Discharges', 'Footnote',
              'Excess Readmission Ratio', 'Predicted Readmission Rate', 'Expected Readmission Rate',
              'Number of Readmissions', 'Start Date', 'End Date']
        ELSE ['Facility ID', 'Facility Name', 'Address', 'City/Town', 'State', 'ZIP Code', 'County/Parish',
              'Hospital Type', 'Hospital Ownership', 'Emergency Services', 'Hospital overall rating',
              'Dual Eligible Share', 'Remarks'] END AS expected
    FROM csv_headers
)
SELECT object_key,
       coalesce((SELECT string_agg(name, '|' ORDER BY name) FROM unnest(expected) AS names(name)
                 WHERE NOT list_contains(header, name)), '') AS missing_headers,
       coalesce((SELECT string_agg(DISTINCT name, '|' ORDER BY name) FROM unnest(header) AS names(name)
                 WHERE NOT list_contains(expected, name)), '') AS extra_headers,
       lines.*, list_has_all(header, expected) AND broken_lines = 0 AS readable
FROM files, LATERAL (
    SELECT count(*) FILTER (line_text <> '') AS data_lines,
           count(*) FILTER (line_text = '') AS empty_lines,
           count(*) FILTER (line_text <> '' AND NOT is_broken AND len(fields) < len(csv_records.header)) AS short_lines,
           count(*) FILTER (line_text <> '' AND is_broken) AS broken_lines
    FROM csv_records WHERE csv_records.object_key = files.object_key
) AS lines
