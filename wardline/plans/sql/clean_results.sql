SELECT line_no, facility_name, facility_id, state, measure_id,
       number_of_discharges::BIGINT AS number_of_discharges, footnote::BIGINT AS footnote,
       exact_ratio AS excess_readmission_ratio,
       exact_predicted AS predicted_readmission_rate, exact_expected AS expected_readmission_rate,
       number_of_readmissions::BIGINT AS number_of_readmissions,
       start_date, end_date, is_suppressed, is_reported, has_malformed
FROM results
