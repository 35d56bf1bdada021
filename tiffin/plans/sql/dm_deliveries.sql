SELECT delivery_key AS origin_id, order_key, courier_key, order_ts, tip_sum, rate FROM loaded_deliveries
