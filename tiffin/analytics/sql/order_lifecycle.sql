SELECT _id AS order_key, restaurant_key, final_status,
       list_min([entry.dttm FOR entry IN statuses IF entry.status = 'OPEN']) AS opened_at,
       list_min([entry.dttm FOR entry IN statuses IF entry.status = 'COOKING']) AS cooking_at,
       list_min([entry.dttm FOR entry IN statuses IF entry.status = 'PACKED']) AS packed_at,
       list_min([entry.dttm FOR entry IN statuses IF entry.status = 'CLOSED']) AS closed_at,
       list_min([entry.dttm FOR entry IN statuses IF entry.status = 'CANCELLED']) AS cancelled_at,
       paid_at, delivered_at,
       (epoch_us(closed_at) - epoch_us(opened_at)) / 1e6 AS kitchen_seconds,
       (epoch_us(delivered_at) - epoch_us(opened_at)) / 1e6 AS door_seconds
FROM latest_orders
LEFT JOIN (SELECT order_key AS _id, min(event_ts) AS paid_at FROM payments GROUP BY 1) USING (_id)
LEFT JOIN (
    SELECT order_key AS _id, min(delivery_ts) AS delivered_at
    FROM staged_deliveries WHERE delivery_ts >= order_ts GROUP BY 1
) USING (_id)
