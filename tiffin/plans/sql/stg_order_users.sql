SELECT _id AS object_id, update_ts, login FROM latest_users_by_run WHERE run = 2
