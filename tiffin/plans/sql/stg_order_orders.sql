SELECT _id AS object_id, update_ts, final_status, strftime(date, '%Y-%m-%d %H:%M:%S') AS date_text,
       len(statuses)::INTEGER AS status_count
FROM latest_orders
