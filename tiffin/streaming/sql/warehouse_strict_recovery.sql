WITH judged AS (
    SELECT 'bonussystem_ranks' AS table_name, id AS position, id::VARCHAR AS key,
           id NOT IN (SELECT id FROM staged_ranks) AS is_bad FROM bonus_ranks
    UNION ALL SELECT 'bonussystem_users', id, id::VARCHAR, order_user_id IS NULL FROM bonus_users
    UNION ALL SELECT 'bonussystem_events', id, id::VARCHAR, id NOT IN (SELECT id FROM staged_events) FROM bonus_outbox
    UNION ALL SELECT 'ordersystem_' || replace(source_table, '_doc', ''), 0, _id, false FROM document_versions
    UNION ALL SELECT 'deliverysystem_couriers', feed_offset, courier_key, courier_key IS NULL
              FROM courier_feed LEFT JOIN (FROM courier_payloads_by_run WHERE run = 2) USING (feed_offset)
    UNION ALL SELECT 'deliverysystem_deliveries', feed_offset, if(year(order_ts) BETWEEN 2020 AND 2049, delivery_key, NULL),
                     delivery_key IS NULL OR order_ts IS NULL
              FROM delivery_feed LEFT JOIN delivery_payloads USING (feed_offset)
),
model(table_name, failed, stored_rows) AS (
    SELECT 'dm_users', count(*) < (SELECT count(DISTINCT _id) FROM user_versions), count(*) FROM loaded_users
    UNION ALL SELECT 'dm_restaurants', count(*) < (SELECT count(DISTINCT _id) FROM restaurant_versions), count(*)
              FROM loaded_restaurants
    UNION ALL SELECT 'dm_timestamps', EXISTS (
                  FROM closing_entries_by_run WHERE run = 2 AND coalesce(year(ts), 0) NOT BETWEEN 2022 AND 2499
              ), count(*) FROM loaded_timestamps
    UNION ALL SELECT 'dm_couriers', count(*) > count(courier_name), count(courier_name)
              FROM staged_couriers_by_run WHERE run = 2
    UNION ALL SELECT 'dm_products', count(*) > count(*) FILTER (is_valid), count(DISTINCT (product_key, active_from))
                  FILTER (is_valid AND restaurant_key IN (SELECT restaurant_key FROM loaded_restaurants))
              FROM latest_entries
    UNION ALL SELECT 'dm_orders', (SELECT count(*) FROM valid_orders) < (SELECT count(*) FROM latest_orders), count(*)
              FROM loaded_orders
    UNION ALL SELECT 'dm_deliveries', (SELECT count(*) FROM valid_deliveries) < (SELECT count(*) FROM staged_deliveries),
                     count(*) FROM loaded_deliveries
    UNION ALL SELECT 'fct_product_sales', (SELECT count(*) FROM valid_items) < (SELECT count(*) FROM items)
                  OR (SELECT count(*) FROM payments) < (SELECT count(*) FROM staged_events WHERE event_type = 'bonus_transaction'),
                     count(*) FROM loaded_sales
    UNION ALL SELECT 'dm_settlement_report', count(*) > count(*) FILTER (published), count(*) FILTER (published)
              FROM settlements
    UNION ALL SELECT 'dm_courier_payments_report', count(*) > count(*) FILTER (published), count(*) FILTER (published)
              FROM courier_payments
)
SELECT table_name, bool_or(is_bad) AS failed,
       if(failed, count(DISTINCT key) FILTER (position < first_bad), NULL) AS rows_at_failure,
       count(DISTINCT key) FILTER (NOT is_bad) AS stored_rows
FROM (SELECT *, min(position) FILTER (is_bad) OVER (PARTITION BY table_name) AS first_bad FROM judged WHERE position >= 0)
GROUP BY 1
UNION ALL SELECT table_name, failed, if(failed, 0, NULL), stored_rows FROM model
