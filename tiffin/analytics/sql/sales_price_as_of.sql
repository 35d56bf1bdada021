SELECT event_id, item_pos, product_key AS product_id, TRY_CAST(price AS DECIMAL(14, 2)) AS charged_price,
       product_price AS menu_price, active_from AS price_since,
       TRY_CAST(charged_price - menu_price AS DECIMAL(14, 2)) AS price_gap
FROM items LEFT JOIN price_history h ON h.product_id = product_key AND active_from <= event_ts AND event_ts < active_to
WHERE product_key IS NOT NULL AND price IS NOT NULL
