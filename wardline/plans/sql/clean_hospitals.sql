SELECT * EXCLUDE (from_feed, record_id, issued_at) FROM hospital_text WHERE NOT from_feed
