SELECT delivery_key, rate, tip_sum, total_sum::DECIMAL(24, 2) AS order_total FROM loaded_deliveries
