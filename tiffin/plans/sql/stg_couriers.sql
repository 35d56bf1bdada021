SELECT courier_key AS object_id, feed_offset, courier_name AS name FROM staged_couriers_by_run WHERE run = 2
