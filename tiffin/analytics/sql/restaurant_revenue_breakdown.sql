WITH sold AS (
    SELECT restaurant_key, date_trunc('month', order_ts)::DATE AS order_month, product_key,
           sum(total_sum) AS amount, sum(count) AS units
    FROM loaded_sales WHERE order_status = 'CLOSED' GROUP BY 1, 2, 3
),
sides AS (
    SELECT *, CASE WHEN units > 0 AND earlier_units > 0
                   THEN (((200 * earlier_amount)::HUGEINT * units + earlier_units) // (2 * earlier_units))::BIGINT * 0.01
              END AS revalued
    FROM sold FULL JOIN (
        SELECT restaurant_key, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, product_key,
               amount AS earlier_amount, units AS earlier_units
        FROM sold
    ) USING (restaurant_key, order_month, product_key)
)
SELECT restaurant_key, order_month,
       coalesce(sum(earlier_amount), 0)::DECIMAL(24, 2) AS previous_revenue,
       coalesce(sum(revalued - earlier_amount), 0)::DECIMAL(24, 2) AS volume_effect,
       coalesce(sum(amount - revalued), 0)::DECIMAL(24, 2) AS price_effect,
       coalesce(sum(amount) FILTER (revalued IS NULL), 0)::DECIMAL(24, 2) AS gained_products,
       coalesce(-sum(earlier_amount) FILTER (revalued IS NULL), 0)::DECIMAL(24, 2) AS lost_products,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS revenue
FROM sides WHERE order_month <= (SELECT max(order_month) FROM sold) GROUP BY 1, 2
