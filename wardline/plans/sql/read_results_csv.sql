SELECT line_id, object_key,
       cells[list_position(header, 'Facility Name')] AS facility_name,
       cells[list_position(header, 'Facility ID')] AS facility_id,
       cells[list_position(header, 'State')] AS state,
       cells[list_position(header, 'Measure Name')] AS measure_id,
       cells[list_position(header, 'Number of Discharges')] AS number_of_discharges,
       cells[list_position(header, 'Footnote')] AS footnote,
       cells[list_position(header, 'Excess Readmission Ratio')] AS excess_readmission_ratio,
       cells[list_position(header, 'Predicted Readmission Rate')] AS predicted_readmission_rate,
       cells[list_position(header, 'Expected Readmission Rate')] AS expected_readmission_rate,
       cells[list_position(header, 'Number of Readmissions')] AS number_of_readmissions,
       cells[list_position(header, 'Start Date')] AS start_date,
       cells[list_position(header, 'End Date')] AS end_date,
       is_broken
FROM csv_records
WHERE object_key ^@ 'raw/results/' AND line_text <> ''
