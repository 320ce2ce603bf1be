SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell_text))::INT AS value_rank,
       cell_text, count(*) AS row_count
FROM result_feed
     UNPIVOT (cell_text FOR column_name IN (COLUMNS(* EXCLUDE (record_id, delivery_id, issued_at, received_at)))),
     tokens
WHERE NOT list_contains(missing, cell_text)
GROUP BY column_name, cell_text
QUALIFY value_rank <= 10
