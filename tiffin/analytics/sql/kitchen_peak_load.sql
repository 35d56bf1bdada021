WITH spans AS (
    SELECT _id, restaurant_key, min(entry.dttm) FILTER (entry.status = 'OPEN') AS opened,
           min(entry.dttm) FILTER (entry.status IN ('CLOSED', 'CANCELLED')) AS ended
    FROM (SELECT _id, restaurant_key, unnest(statuses) AS entry FROM latest_orders)
    GROUP BY 1, 2 HAVING opened < ended
),
loads AS (
    SELECT a._id, a.restaurant_key, a.opened, count(*) AS in_progress
    FROM spans a JOIN spans b ON a.restaurant_key = b.restaurant_key AND b.opened <= a.opened AND a.opened < b.ended
    GROUP BY ALL
)
SELECT restaurant_key, opened::DATE AS start_date, count(*) AS orders_started, max(in_progress) AS peak_load,
       first(opened ORDER BY in_progress DESC, opened) AS peak_at
FROM loads GROUP BY 1, 2
