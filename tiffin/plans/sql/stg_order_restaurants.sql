SELECT _id AS object_id, update_ts, name, len(menu)::INTEGER AS menu_size FROM latest_restaurants_by_run WHERE run = 2
