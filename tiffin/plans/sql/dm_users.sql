SELECT user_key AS user_id, user_name, user_login FROM loaded_users
