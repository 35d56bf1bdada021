SELECT order_key, concat_ws(',',
    CASE WHEN user_key NOT IN (SELECT user_key FROM loaded_users) THEN 'user' END,
    CASE WHEN restaurant_key NOT IN (SELECT restaurant_key FROM loaded_restaurants) THEN 'restaurant' END,
    CASE WHEN order_ts NOT IN (SELECT order_ts FROM loaded_timestamps) THEN 'timestamp' END
) AS missing
FROM valid_orders
