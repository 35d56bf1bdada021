SELECT delivery_key AS delivery_id, order_ts, date_trunc('second', order_ts) AS order_second FROM staged_deliveries
