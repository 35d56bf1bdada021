SELECT restaurant_id, settlement_date,
       CASE WHEN o.run IS NULL THEN 'added' WHEN n.orders_count IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.orders_count AS old_orders, n.orders_count AS new_orders,
       o.restaurant_reward_sum AS old_reward, n.restaurant_reward_sum AS new_reward,
       (coalesce(new_reward, 0) - coalesce(old_reward, 0))::DECIMAL(14, 2) AS adjustment
FROM (SELECT * FROM settlements_by_run WHERE run = 1) o FULL JOIN settlements n USING (restaurant_id, settlement_date)
WHERE settlement_date < DATE '2024-03-01'
  AND (old_orders IS DISTINCT FROM new_orders OR old_reward IS DISTINCT FROM new_reward)
