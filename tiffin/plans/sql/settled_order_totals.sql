SELECT restaurant_key, order_ts::DATE AS settlement_date, order_key, sum(total_sum)::DECIMAL(24, 2) AS total_sum,
       sum(bonus_payment)::DECIMAL(24, 2) AS bonus_payment, sum(bonus_grant)::DECIMAL(24, 2) AS bonus_grant
FROM loaded_sales WHERE order_status = 'CLOSED' GROUP BY 1, 2, 3
