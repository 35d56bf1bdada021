SELECT read_seq, _id AS object_id, update_ts, row_number() OVER (ORDER BY update_ts, read_seq) AS load_order
FROM order_versions
