SELECT *, concat_ws(',',
    CASE WHEN courier_id IS NULL THEN 'courier_id' END, CASE WHEN delivery_id IS NULL THEN 'delivery_id' END,
    CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN order_ts IS NULL THEN 'order_ts' END,
    CASE WHEN rate IS NULL THEN 'rate' END, CASE WHEN tip_sum IS NULL THEN 'tip_sum' END
) AS bad_fields
FROM (
    SELECT feed_offset, delivery_key AS delivery_id, order_key AS order_id, courier_key AS courier_id, order_ts,
           TRY_CAST(rate AS SMALLINT) AS rate, TRY_CAST(tip_sum AS DECIMAL(14, 2)) AS tip_sum
    FROM delivery_payloads
)
