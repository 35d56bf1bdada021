WITH trips AS (
    SELECT *, coalesce(order_ts > INTERVAL 120 MINUTE + max(delivery_ts) OVER (
        PARTITION BY courier_key ORDER BY order_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM staged_deliveries WHERE courier_key IS NOT NULL AND delivery_ts >= order_ts
)
SELECT courier_key, min(order_ts) AS shift_start, max(delivery_ts) AS shift_end, count(*) AS deliveries,
       coalesce(sum(tip_sum) FILTER (tip_sum >= 0), 0)::DECIMAL(24, 2) AS tips
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY courier_key ORDER BY order_ts) AS shift FROM trips)
GROUP BY courier_key, shift
