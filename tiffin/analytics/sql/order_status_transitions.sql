WITH entries AS (
    SELECT DISTINCT _id, restaurant_key, entry.status AS status, entry.dttm AS dttm
    FROM (SELECT _id, restaurant_key, unnest(statuses) AS entry FROM latest_orders)
    WHERE restaurant_key IS NOT NULL AND entry.status IS NOT NULL AND entry.dttm IS NOT NULL
)
SELECT restaurant_key, from_status, to_status, count(*) AS transitions,
       avg(micros) / 1e6 AS mean_seconds, max(micros) / 1e6 AS max_seconds
FROM (
    SELECT restaurant_key, status AS from_status, lead(status, 1, '(end)') OVER history AS to_status,
           date_diff('microsecond', dttm, lead(dttm) OVER history) AS micros
    FROM entries WINDOW history AS (PARTITION BY _id ORDER BY dttm, status)
)
GROUP BY ALL
