SELECT feed_offset, order_ts, delivery_ts, rate, tip_sum::DECIMAL(24, 2) AS tip_sum FROM delivery_payloads
