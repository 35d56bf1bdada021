WITH entries AS (
    SELECT product_key, active_from, restaurant_key IN (SELECT restaurant_key FROM loaded_restaurants) AS loads
    FROM latest_entries WHERE is_valid
)
SELECT *, 0::BIGINT AS dangling_rows FROM (
    SELECT 'dm_users' AS table_name, count(*) AS stored_rows, 0::BIGINT AS waiting_rows FROM loaded_users
    UNION ALL SELECT 'dm_restaurants', count(*), 0 FROM loaded_restaurants
    UNION ALL SELECT 'dm_timestamps', count(*), 0 FROM loaded_timestamps
    UNION ALL SELECT 'dm_couriers', count(*), 0 FROM loaded_couriers
    UNION ALL SELECT 'dm_products', count(DISTINCT (product_key, active_from)) FILTER (loads), count(*) FILTER (NOT loads)
              FROM entries
    UNION ALL SELECT 'dm_orders', count(*), (SELECT count(*) FROM valid_orders) - count(*) FROM loaded_orders
    UNION ALL SELECT 'dm_deliveries', count(*), (SELECT count(*) FROM valid_deliveries) - count(*) FROM loaded_deliveries
    UNION ALL SELECT 'fct_product_sales', count(*), (SELECT count(*) FROM valid_items) - count(*) FROM loaded_sales
)
