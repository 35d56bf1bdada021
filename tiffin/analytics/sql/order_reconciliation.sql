SELECT * FROM (
    SELECT order_key, final_status, cost, paid_total, coalesce(trips, 0) AS deliveries,
           CASE WHEN read_seq IS NULL THEN 'unknown_order'
                WHEN final_status IS DISTINCT FROM 'CLOSED'
                    THEN CASE WHEN paid_total IS NOT NULL OR trips > 0 THEN 'not_closed' END
                WHEN paid_total IS NULL THEN 'unpaid'
                WHEN cost IS DISTINCT FROM paid_total THEN 'amount_differs'
                WHEN trips IS NULL THEN 'undelivered'
                WHEN trips > 1 THEN 'delivered_twice' END AS issue
    FROM (SELECT _id AS order_key, * FROM latest_orders)
    FULL JOIN (
        SELECT p.order_key, sum(total_sum)::DECIMAL(24, 2) AS paid_total
        FROM payments p LEFT JOIN valid_items USING (event_id) GROUP BY 1
    ) USING (order_key)
    FULL JOIN (SELECT order_key, count(*) AS trips FROM staged_deliveries GROUP BY 1) USING (order_key)
)
WHERE order_key IS NOT NULL AND issue IS NOT NULL
