SELECT restaurant_id, active_from AS name_since, order_ts::DATE AS settlement_date, h.restaurant_name,
       count(DISTINCT order_key)::INTEGER AS orders_count, sum(total_sum)::DECIMAL(14, 2) AS orders_total_sum,
       round(0.75 * sum(total_sum) - sum(bonus_payment), 2)::DECIMAL(14, 2) AS restaurant_reward_sum
FROM loaded_sales JOIN (
    SELECT *, lag(active_from) OVER names IS NULL AS is_first, lead(active_from) OVER names IS NULL AS is_last
    FROM name_history WINDOW names AS (PARTITION BY restaurant_id ORDER BY active_from)
) h ON restaurant_id = restaurant_key AND (is_first OR active_from <= order_ts) AND (is_last OR order_ts < active_to)
WHERE order_status = 'CLOSED'
GROUP BY 1, 2, 3, 4
