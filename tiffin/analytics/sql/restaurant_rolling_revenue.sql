SELECT *, revenue_7d::DOUBLE / nullif(revenue_prior_7d, 0) AS week_ratio FROM (
    SELECT d.restaurant_id, d.settlement_date, d.orders_total_sum AS revenue,
           (sum(e.orders_total_sum) FILTER (d.settlement_date - e.settlement_date <= 6))::DECIMAL(24, 2) AS revenue_7d,
           coalesce(sum(e.orders_total_sum) FILTER (d.settlement_date - e.settlement_date BETWEEN 7 AND 13), 0)
               ::DECIMAL(24, 2) AS revenue_prior_7d,
           (sum(e.orders_total_sum) FILTER (e.settlement_date >= date_trunc('month', d.settlement_date)))
               ::DECIMAL(24, 2) AS month_to_date
    FROM settlements d JOIN settlements e ON e.restaurant_id = d.restaurant_id AND e.settlement_date <= d.settlement_date
    WHERE d.published AND e.published
    GROUP BY 1, 2, 3
)
