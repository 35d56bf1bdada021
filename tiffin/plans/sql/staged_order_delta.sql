SELECT _id AS object_id, update_ts FROM latest_orders WHERE update_ts >= TIMESTAMP '2024-03-01'
