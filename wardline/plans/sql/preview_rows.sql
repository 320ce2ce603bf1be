SELECT (row_number() OVER (ORDER BY line_no))::INT AS row_no,
       * EXCLUDE (from_feed, record_id, delivery_id, issued_at, received_at)
FROM result_text
WHERE NOT from_feed
QUALIFY row_no <= 5
