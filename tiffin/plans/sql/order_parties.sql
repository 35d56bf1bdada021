SELECT _id AS order_key, user_key, restaurant_key FROM latest_orders
