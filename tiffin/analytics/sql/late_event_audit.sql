SELECT *, date_diff('microsecond', event_ts, high_water_ts) // 1000000 AS lag_seconds
FROM (
    SELECT id, event_type, event_ts,
           max(event_ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_ts
    FROM bonus_outbox WHERE id >= 0
)
WHERE event_ts < high_water_ts - INTERVAL 15 MINUTE
