SELECT order_key, status_pos, status, ts FROM closing_entries_by_run WHERE run = 2
