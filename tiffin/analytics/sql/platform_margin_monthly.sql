SELECT *, (fee_income + tips_kept - courier_pay)::DECIMAL(24, 2) AS margin FROM (
    SELECT first_day AS settlement_month, coalesce(restaurants, 0) AS restaurants, coalesce(couriers, 0) AS couriers,
           coalesce(fees, 0)::DECIMAL(24, 2) AS fee_income, coalesce(pay, 0)::DECIMAL(24, 2) AS courier_pay,
           coalesce(kept, 0)::DECIMAL(24, 2) AS tips_kept
    FROM (
        SELECT date_trunc('month', settlement_date)::DATE AS first_day, count(DISTINCT restaurant_id) AS restaurants,
               sum(order_processing_fee) AS fees
        FROM settlements WHERE published GROUP BY 1
    ) FULL JOIN (
        SELECT make_date(settlement_year, settlement_month, 1) AS first_day, count(DISTINCT courier_key) AS couriers,
               sum(courier_order_sum) AS pay, sum(courier_order_sum + courier_tips_sum - courier_reward_sum) AS kept
        FROM courier_payments WHERE published GROUP BY 1
    ) USING (first_day)
)
