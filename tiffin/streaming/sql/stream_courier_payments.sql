SELECT courier_key, settlement_year, settlement_month, orders_count, orders_total_sum, rate_avg, courier_tips_sum,
       courier_reward_sum
FROM courier_payments WHERE orders_count > 0
