SELECT 'bonus_ranks' AS source_table, count(*) AS source_rows, max(id) AS last_position, NULL::TIMESTAMP AS last_ts
FROM bonus_ranks WHERE id >= 0
UNION ALL SELECT 'bonus_users', count(*), max(id), NULL FROM bonus_users WHERE id >= 0
UNION ALL SELECT 'bonus_outbox', count(*), max(id), NULL FROM bonus_outbox WHERE id >= 0
UNION ALL SELECT 'user_docs', count(*), NULL, max(update_ts) FROM user_docs WHERE update_ts > DATE '2022-01-01'
UNION ALL SELECT 'restaurant_docs', count(*), NULL, max(update_ts) FROM restaurant_docs WHERE update_ts > DATE '2022-01-01'
UNION ALL SELECT 'order_docs', count(*), NULL, max(update_ts) FROM order_docs WHERE update_ts > DATE '2022-01-01'
UNION ALL SELECT 'courier_feed', count(*), max(feed_offset), NULL FROM courier_feed WHERE feed_offset >= 0
UNION ALL SELECT 'delivery_feed', count(*), max(feed_offset), NULL FROM delivery_feed WHERE feed_offset >= 0
