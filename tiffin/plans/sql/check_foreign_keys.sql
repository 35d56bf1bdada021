WITH children(relationship, parent, key) AS (
    SELECT 'order_user', 'user', user_key FROM valid_orders
    UNION ALL SELECT 'order_restaurant', 'restaurant', restaurant_key FROM valid_orders
    UNION ALL SELECT 'order_timestamp', 'timestamp', order_ts::VARCHAR FROM valid_orders
    UNION ALL SELECT 'product_restaurant', 'restaurant', restaurant_key FROM latest_entries WHERE is_valid
    UNION ALL SELECT 'delivery_timestamp', 'timestamp', order_ts::VARCHAR FROM valid_deliveries
    UNION ALL SELECT 'delivery_order', 'order', order_key FROM valid_deliveries
    UNION ALL SELECT 'delivery_courier', 'courier', courier_key FROM valid_deliveries
    UNION ALL SELECT 'sale_order', 'order', order_key FROM valid_items
    UNION ALL SELECT 'sale_product', 'product', product_key FROM valid_items
),
parents(parent, key) AS (
    SELECT 'user', user_key FROM loaded_users
    UNION ALL SELECT 'restaurant', restaurant_key FROM loaded_restaurants
    UNION ALL SELECT 'timestamp', order_ts::VARCHAR FROM loaded_timestamps
    UNION ALL SELECT 'order', order_key FROM loaded_orders
    UNION ALL SELECT 'courier', courier_key FROM loaded_couriers
    UNION ALL SELECT 'product', product_key FROM loaded_products
)
SELECT relationship, count(c.key) AS child_rows, count(c.key) FILTER (p.key IS NULL) AS orphan_rows,
       count(DISTINCT c.key) FILTER (p.key IS NULL) AS missing_keys
FROM unnest([
    'order_user', 'order_restaurant', 'order_timestamp', 'product_restaurant', 'delivery_timestamp',
    'delivery_order', 'delivery_courier', 'sale_order', 'sale_product'
]) relationships(relationship)
LEFT JOIN children c USING (relationship)
LEFT JOIN parents p ON p.parent = c.parent AND p.key = c.key
GROUP BY 1
