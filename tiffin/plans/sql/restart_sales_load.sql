SELECT event_id, item_pos, order_key, product_key, total_sum, batch_no
FROM loaded_sales JOIN (SELECT id AS event_id, min(run) AS batch_no FROM outbox_by_run GROUP BY 1) USING (event_id)
