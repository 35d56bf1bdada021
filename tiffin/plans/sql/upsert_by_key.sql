SELECT _id AS order_key, n.final_status, n.cost, n.update_ts, o.final_status AS old_status,
       CASE WHEN o.read_seq IS NULL THEN 'inserted'
            WHEN o.read_seq = n.read_seq THEN 'untouched'
            WHEN o.final_status IS DISTINCT FROM n.final_status OR o.cost IS DISTINCT FROM n.cost THEN 'changed'
            ELSE 'restamped' END AS action
FROM latest_orders n LEFT JOIN (SELECT * FROM latest_orders_by_run WHERE run = 1) o USING (_id)
