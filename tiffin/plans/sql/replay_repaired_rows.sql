WITH letters(capital, small) AS (VALUES ('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')),
taken AS (
    SELECT 'dm_deliveries' AS table_name, delivery_key AS source_key, 0 AS item_pos,
           delivery_key IN (SELECT delivery_key FROM valid_deliveries) AS waited,
           [order_key, courier_key] AS sent_keys, [coalesce(doc ->> '$.tip_sum', '0')] AS sent_amounts,
           if(rate BETWEEN 0 AND 5, 1, NULL) AS count,
           date_trunc('second', order_ts) IN (SELECT order_ts FROM loaded_timestamps) AS has_time
    FROM staged_deliveries ANTI JOIN loaded_deliveries USING (delivery_key)
    UNION ALL
    SELECT 'fct_product_sales', event_id::VARCHAR, item_pos,
           EXISTS (FROM valid_items v WHERE v.event_id = i.event_id AND v.item_pos = i.item_pos), [order_key, product_key],
           [(item ->> '$.price'), coalesce(item ->> '$.bonus_payment', '0'), coalesce(item ->> '$.bonus_grant', '0')],
           count, true
    FROM (
        SELECT items.*, json_extract(doc, '$.product_payments[' || item_pos || ']') AS item
        FROM items ANTI JOIN loaded_sales USING (event_id, item_pos) JOIN payments USING (event_id)
    ) i
),
repaired AS (
    SELECT *, [translate(trim(key, ' '), capital, small) FOR key IN sent_keys] AS keys,
           [if(regexp_full_match(amount, any_number), TRY_CAST(amount AS DECIMAL(27, 15)), NULL)
            FOR amount IN [regexp_replace(sent, '^([0-9]+),([0-9]{1,2})$', '\1.\2') FOR sent IN sent_amounts]] AS amounts
    FROM taken, letters, notation
),
judged AS (
    SELECT *, TRY_CAST(round(count * amounts[1], 2) AS DECIMAL(14, 2)) AS total,
           [TRY_CAST(round(amount, 2) AS DECIMAL(14, 2)) >= 0 IS TRUE FOR amount IN amounts] AS storable,
           keys[1] AS order_id, keys[2] AS other_id
    FROM repaired
),
placed AS (
    SELECT *, CASE
        WHEN (list_count(keys) = 2 AND count >= 0 AND total >= 0 AND list_bool_and(storable)) IS NOT TRUE THEN 'rejected'
        WHEN has_time AND order_id IN (SELECT order_key FROM loaded_orders) AND if(
            table_name = 'dm_deliveries',
            other_id IN (SELECT courier_key FROM loaded_couriers), other_id IN (SELECT product_key FROM loaded_products)
        ) THEN 'loaded' ELSE 'waiting' END AS new_state
    FROM judged
)
SELECT table_name, source_key, item_pos, if(waited, 'waiting', 'rejected') AS old_state, new_state,
       if(new_state = 'loaded', order_id, NULL) AS order_key, if(new_state = 'loaded', total, NULL) AS amount
FROM placed
