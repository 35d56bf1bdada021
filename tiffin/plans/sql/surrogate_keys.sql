SELECT order_key, row_number() OVER (ORDER BY batch_no, order_key) AS id, batch_no
FROM (SELECT _id AS order_key, min(run) AS batch_no FROM latest_orders_by_run GROUP BY 1)
