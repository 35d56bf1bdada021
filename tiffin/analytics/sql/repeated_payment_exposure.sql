SELECT restaurant_key, date_trunc('month', order_ts)::DATE AS order_month,
       count(DISTINCT order_key) AS orders_count,
       sum(total_sum)::DECIMAL(24, 2) AS repeated_sum,
       round(0.75 * sum(total_sum) - sum(bonus_payment), 2)::DECIMAL(24, 2) AS overpaid_sum
FROM loaded_sales
WHERE order_status = 'CLOSED' AND event_id NOT IN (SELECT min(event_id) FROM payments GROUP BY event_value)
GROUP BY 1, 2
