SELECT event_id, min(event_id) OVER alike AS original_id, order_key, (row_number() OVER alike - 1)::INTEGER AS copy_no
FROM payments WINDOW alike AS (PARTITION BY event_value ORDER BY event_id) QUALIFY copy_no > 0
