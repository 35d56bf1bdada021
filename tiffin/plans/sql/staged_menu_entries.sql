SELECT restaurant_key, active_from, menu_pos, product_key, product_name, rounded_price::DECIMAL(24, 2) AS product_price
FROM latest_entries
