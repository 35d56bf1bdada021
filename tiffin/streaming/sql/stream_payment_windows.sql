SELECT time_bucket(INTERVAL 15 MINUTE, p.event_ts) AS window_start, count(DISTINCT event_id) AS payments,
       count(item_pos) AS valid_items, coalesce(sum(total_sum), 0)::DECIMAL(24, 2) AS total_sum,
       coalesce(sum(bonus_payment), 0)::DECIMAL(24, 2) AS bonus_payment
FROM payments p LEFT JOIN valid_items USING (event_id) GROUP BY 1
