SELECT origin_id, courier_key, CASE WHEN missing IS NULL THEN known_in_run END AS loaded_in_run, missing
FROM (
    SELECT delivery_key AS origin_id, courier_key, known_in_run,
           CASE WHEN known_in_run IS NULL THEN 'courier'
                WHEN order_key NOT IN (SELECT order_key FROM loaded_orders) THEN 'order'
                WHEN order_ts NOT IN (SELECT order_ts FROM loaded_timestamps) THEN 'timestamp' END AS missing
    FROM valid_deliveries
    LEFT JOIN (SELECT courier_key, min(run) AS known_in_run FROM couriers_by_run GROUP BY 1) USING (courier_key)
)
