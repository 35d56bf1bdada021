SELECT courier_key, settlement_year, settlement_month,
       CASE WHEN old_orders IS NULL THEN 'added' WHEN new_orders IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_orders, new_orders, old_reward, new_reward,
       (coalesce(new_reward, 0) - coalesce(old_reward, 0))::DECIMAL(14, 2) AS adjustment
FROM (
    SELECT courier_key, settlement_year, settlement_month,
           max(orders_count) FILTER (run = 1) AS old_orders, max(orders_count) FILTER (run = 2) AS new_orders,
           max(courier_reward_sum) FILTER (run = 1) AS old_reward,
           max(courier_reward_sum) FILTER (run = 2) AS new_reward
    FROM courier_payments_by_run WHERE make_date(settlement_year, settlement_month, 1) < DATE '2024-03-01'
    GROUP BY 1, 2, 3
)
WHERE old_orders IS DISTINCT FROM new_orders OR old_reward IS DISTINCT FROM new_reward
