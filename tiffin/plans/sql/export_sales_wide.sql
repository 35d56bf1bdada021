SELECT event_id, item_pos, order_key, order_status, order_ts, date_trunc('month', order_ts)::DATE AS order_month,
       user_login, restaurant_name, product_key, product_name, product_price AS menu_price, count, total_sum
FROM loaded_sales JOIN loaded_products USING (product_key)
