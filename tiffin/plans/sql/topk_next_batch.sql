SELECT batch_limit, read_seq, _id AS object_id, update_ts, max(update_ts) OVER (PARTITION BY batch_limit) AS next_cursor
FROM (SELECT *, rank() OVER (ORDER BY update_ts) AS place FROM order_versions WHERE update_ts > TIMESTAMP '2024-02-01')
JOIN unnest([1, 100, 10000]) limits(batch_limit) ON place <= batch_limit
