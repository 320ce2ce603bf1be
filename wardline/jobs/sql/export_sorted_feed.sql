SELECT row_number() OVER (ORDER BY exported) AS record_no, *
FROM (SELECT facility_id, measure_id, start_date, end_date, COLUMNS('^number_of'), COLUMNS('_readmission_rat'),
             footnote, is_suppressed, is_reported
      FROM feed) AS exported
