SELECT 'restaurant' AS payee_type, restaurant_id AS payee_key, restaurant_name AS payee_name,
       settlement_date AS period_start, orders_count, orders_total_sum, order_processing_fee,
       restaurant_reward_sum AS reward_sum
FROM settlements WHERE published
UNION ALL
SELECT 'courier', courier_key, courier_name, make_date(settlement_year, settlement_month, 1),
       orders_count, orders_total_sum, order_processing_fee, courier_reward_sum
FROM courier_payments WHERE published
