WITH loadable AS (
    SELECT * FROM valid_orders_by_run o
    WHERE EXISTS (FROM users_by_run d WHERE d.user_key = o.user_key AND d.run <= o.run)
      AND EXISTS (FROM restaurants_by_run d WHERE d.restaurant_key = o.restaurant_key AND d.run <= o.run)
      AND EXISTS (FROM timestamps_by_run d WHERE d.order_ts = o.order_ts AND d.run <= o.run)
),
-- The newest version that could load, in the first run that could load it.
stored AS (SELECT * FROM loadable QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, run) = 1)
SELECT r.restaurant_key AS restaurant_id, r.active_from, r.restaurant_name, order_ts::DATE AS settlement_date,
       count(DISTINCT o.order_key)::INTEGER AS orders_count,
       sum(total_sum)::DECIMAL(14, 2) AS orders_total_sum,
       round(0.75 * sum(total_sum) - sum(bonus_payment), 2)::DECIMAL(14, 2) AS restaurant_reward_sum,
       r.active_to = TIMESTAMP '2099-12-31' AS is_current
FROM stored o
ASOF JOIN restaurant_rows r ON r.restaurant_key = o.restaurant_key AND o.run >= r.run
JOIN valid_items i ON i.order_key = o.order_key
WHERE order_status = 'CLOSED' AND product_key IN (SELECT product_id FROM product_rows)
GROUP BY ALL
