SELECT event_id, p.order_key, event_ts, feed_offset, delivery_key AS delivery_id, courier_key AS courier_id
FROM payments p LEFT JOIN delivery_payloads d
    ON d.order_key = p.order_key AND order_ts BETWEEN event_ts - INTERVAL 60 MINUTE AND event_ts + INTERVAL 60 MINUTE
WHERE p.order_key IS NOT NULL
