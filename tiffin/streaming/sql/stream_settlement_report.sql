SELECT restaurant_key AS restaurant_id, date::DATE AS settlement_date, count(DISTINCT _id)::INTEGER AS orders_count,
       sum(total_sum)::DECIMAL(14, 2) AS orders_total_sum, sum(bonus_payment)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
       round(0.75 * sum(total_sum) - sum(bonus_payment), 2)::DECIMAL(14, 2) AS restaurant_reward_sum
FROM closed_orders JOIN valid_items ON order_key = _id
WHERE restaurant_key IS NOT NULL GROUP BY 1, 2
