SELECT order_key, status, ts, min(run) AS batch_no FROM closing_entries_by_run WHERE ts IS NOT NULL GROUP BY ALL
