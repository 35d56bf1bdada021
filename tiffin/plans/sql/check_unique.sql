SELECT check_name, key_1, key_2, count(*) AS copies, min(position) AS first_position, max(position) AS last_position
FROM (
    SELECT 'account_user', order_user_id, '', id FROM staged_accounts
    UNION ALL SELECT 'courier_id', courier_key, '', feed_offset FROM courier_payloads_by_run WHERE run = 2
    UNION ALL SELECT 'delivery_id', delivery_key, '', feed_offset FROM delivery_payloads
    UNION ALL SELECT 'order_product', order_key, product_key, event_id FROM items
) occurrences(check_name, key_1, key_2, position)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
