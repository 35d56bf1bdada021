SELECT delivery_key AS object_id, feed_offset, order_ts AS object_ts FROM staged_deliveries
