SELECT _id AS object_id, read_seq, update_ts, final_status, restaurant_key, cost FROM latest_orders
