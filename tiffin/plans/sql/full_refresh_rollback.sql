SELECT restaurant_id, settlement_date, orders_count, orders_total_sum, restaurant_reward_sum, run AS generation
FROM settlements_by_run
WHERE published AND run = CASE WHEN EXISTS (FROM settlements WHERE NOT published) THEN 1 ELSE 2 END
