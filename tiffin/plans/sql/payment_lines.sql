SELECT event_id, item_pos, event_ts, order_key, product_key, count AS quantity FROM items
