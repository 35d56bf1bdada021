SELECT restaurant_key, order_month, (row_number() OVER (menu ORDER BY revenue DESC, product_key))::INTEGER AS place,
       product_key, revenue, units, revenue::DOUBLE / nullif(sum(revenue) OVER menu, 0) AS revenue_share
FROM (
    SELECT restaurant_key, date_trunc('month', order_ts)::DATE AS order_month, product_key,
           sum(total_sum)::DECIMAL(24, 2) AS revenue, sum(count)::BIGINT AS units
    FROM loaded_sales WHERE order_status = 'CLOSED' GROUP BY ALL
)
WINDOW menu AS (PARTITION BY restaurant_key, order_month)
QUALIFY place <= 3
