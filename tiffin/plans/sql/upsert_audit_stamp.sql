SELECT object_id, feed_offset,
       CASE WHEN in_delta THEN TIMESTAMP '2024-05-02 00:15:00.25' ELSE TIMESTAMP '2024-03-01 00:15:00' END AS updated_at,
       in_delta AND loads = 2 AS restamped, in_delta
FROM (
    SELECT delivery_key AS object_id, max(feed_offset) AS feed_offset, count(*) AS loads,
           count(*) = count(DISTINCT feed_offset) AS in_delta
    FROM staged_deliveries_by_run GROUP BY 1
)
