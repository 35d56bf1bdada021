SELECT delivery_key AS delivery_id, d.order_ts, t.order_ts AS order_second
FROM staged_deliveries d JOIN loaded_timestamps t ON t.order_ts = date_trunc('second', d.order_ts)
