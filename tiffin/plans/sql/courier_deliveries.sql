SELECT courier_key, courier_name, delivery_key, order_ts FROM loaded_couriers LEFT JOIN loaded_deliveries USING (courier_key)
