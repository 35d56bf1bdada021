SELECT order_ts AS ts, year(ts)::SMALLINT AS year, month(ts)::SMALLINT AS month, day(ts)::SMALLINT AS day,
       strftime(ts, '%H:%M:%S') AS time, ts::DATE AS date
FROM loaded_timestamps
