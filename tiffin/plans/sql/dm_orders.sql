SELECT order_key, order_status, user_key, restaurant_key, order_ts FROM loaded_orders
