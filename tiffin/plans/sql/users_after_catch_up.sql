SELECT user_key AS user_id, user_name, user_login FROM users_by_run
QUALIFY run = max(run) OVER (PARTITION BY user_key)
