WITH counts AS (
    SELECT source_table, moment::DATE AS counted_date, count(*) AS n
    FROM (
        SELECT source_table, update_ts AS moment FROM (
            SELECT 'user_docs' AS source_table, update_ts FROM user_docs
            UNION ALL SELECT 'restaurant_docs', update_ts FROM restaurant_docs
            UNION ALL SELECT 'order_docs', update_ts FROM order_docs
        ) WHERE update_ts > TIMESTAMP '2022-01-01'
        UNION ALL SELECT 'bonus_outbox', event_ts FROM bonus_outbox WHERE id >= 0
        UNION ALL SELECT 'courier_feed', fetched_at FROM courier_feed WHERE feed_offset >= 0
        UNION ALL SELECT 'delivery_feed', fetched_at FROM delivery_feed WHERE feed_offset >= 0
    ) WHERE moment IS NOT NULL GROUP BY 1, 2
),
last AS (SELECT max(counted_date) AS last_day FROM counts WHERE counted_date <= current_date),
listed AS (
    SELECT source_table, unnest(generate_series(min(counted_date), any_value(last_day), INTERVAL 1 DAY))::DATE AS feed_date
    FROM counts, last GROUP BY 1
    UNION SELECT source_table, counted_date FROM counts
),
compared AS (
    SELECT l.source_table, feed_date,
           coalesce(max(n) FILTER (counted_date = feed_date), 0) AS feed_rows,
           (list(n::DOUBLE ORDER BY counted_date DESC) FILTER (counted_date < feed_date))[:4] AS earlier
    FROM listed l
    LEFT JOIN counts c ON c.source_table = l.source_table AND dayofweek(counted_date) = dayofweek(feed_date)
    GROUP BY 1, 2
)
SELECT source_table, feed_date, feed_rows, if(len(earlier) = 4, list_median(earlier), NULL) AS usual_rows,
       CASE WHEN feed_date > current_date THEN 'future'
            WHEN feed_date = last_day THEN 'unfinished'
            WHEN usual_rows IS NULL THEN 'no_history'
            WHEN abs(feed_rows - usual_rows) <= greatest(0.25 * usual_rows, 4 * sqrt(usual_rows + 1)) THEN 'normal'
            WHEN feed_rows < usual_rows THEN 'low' ELSE 'high' END AS verdict
FROM compared, last
