SELECT date_trunc('month', i.event_ts)::DATE AS payment_month,
       CASE WHEN v.event_id IS NULL THEN 'rejected'
            WHEN p.product_key IS NULL THEN 'unknown_product'
            WHEN o.order_key IS NULL THEN 'unknown_order'
            WHEN o.order_status <> 'CLOSED' THEN 'not_closed'
            WHEN s.published THEN 'settled' ELSE 'held_back' END AS outcome,
       count(*) AS items,
       coalesce(sum(TRY_CAST(i.total_sum AS DECIMAL(14, 2))), 0)::DECIMAL(24, 2) AS total_sum
FROM items i
LEFT JOIN valid_items v ON v.event_id = i.event_id AND v.item_pos = i.item_pos
LEFT JOIN loaded_products p ON p.product_key = i.product_key
LEFT JOIN loaded_orders o ON o.order_key = i.order_key
LEFT JOIN settlements s ON s.restaurant_id = o.restaurant_key AND s.settlement_date = o.order_ts::DATE
GROUP BY 1, 2
