SELECT line_id,
       cells[list_position(header, 'Facility ID')] AS facility_id,
       cells[list_position(header, 'Facility Name')] AS facility_name,
       cells[list_position(header, 'Address')] AS address,
       cells[list_position(header, 'City/Town')] AS city,
       cells[list_position(header, 'State')] AS state,
       cells[list_position(header, 'ZIP Code')] AS zip_code,
       cells[list_position(header, 'County/Parish')] AS county,
       cells[list_position(header, 'Hospital Type')] AS hospital_type,
       cells[list_position(header, 'Hospital Ownership')] AS hospital_ownership,
       cells[list_position(header, 'Emergency Services')] AS emergency_services,
       try_cast(regexp_extract(cells[list_position(header, 'Hospital overall rating')],
                               '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS SMALLINT) AS overall_rating,
       try_cast(regexp_extract(cells[list_position(header, 'Dual Eligible Share')],
                               '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(7,4)) AS dual_eligible_share,
       cells[list_position(header, 'Remarks')] AS remarks
FROM csv_records
WHERE object_key ^@ 'raw/hospitals/' AND line_text <> '' AND NOT is_broken
