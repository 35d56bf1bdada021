SELECT courier_key AS origin_id, courier_name AS name FROM loaded_couriers
