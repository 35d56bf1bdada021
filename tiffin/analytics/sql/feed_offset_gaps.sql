SELECT source_table,
       lag(feed_offset, 1, -1) OVER (PARTITION BY source_table ORDER BY feed_offset) + 1 AS first_missing,
       feed_offset - 1 AS last_missing,
       feed_offset - first_missing AS missing_items,
       fetched_at AS resumed_at
FROM (
    SELECT 'courier_feed' AS source_table, feed_offset, fetched_at FROM courier_feed
    UNION ALL SELECT 'delivery_feed', feed_offset, fetched_at FROM delivery_feed
)
WHERE feed_offset >= 0
QUALIFY missing_items > 0
