SELECT order_key, status_pos, ts, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
       strftime(ts, '%H:%M:%S') AS time, ts::DATE AS date
FROM closing_entries_by_run WHERE run = 2
