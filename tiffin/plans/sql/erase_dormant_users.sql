SELECT u._id AS user_key,
       greatest(u.update_ts, last_order) < TIMESTAMP '2024-02-01' AS dormant,
       CASE WHEN dormant AND u.login IS NOT NULL THEN 'erased' ELSE u.login END AS login,
       CASE WHEN dormant AND u.device_id IS NOT NULL THEN 'erased' ELSE u.device_id END AS device_id,
       CASE WHEN dormant AND l.user_name IS NOT NULL THEN 'erased' ELSE l.user_name END AS user_name,
       coalesce(placed, 0) AS orders_count,
       coalesce(delivered, 0) AS deliveries,
       CASE WHEN dormant THEN 0 ELSE coalesce(remarked, 0) END AS remarks,
       CASE WHEN dormant THEN 0 ELSE coalesce(addressed, 0) END AS addresses,
       CASE WHEN dormant THEN 0 ELSE coalesce(reviewed, 0) END AS reviews
FROM latest_users_by_run u
LEFT JOIN loaded_users l ON l.user_key = u._id
LEFT JOIN (
    SELECT user_key, max(update_ts) AS last_order, count(*) AS placed, count(remark) AS remarked
    FROM latest_orders GROUP BY user_key
) o ON o.user_key = u._id
LEFT JOIN (
    SELECT user_key, count(*) AS delivered,
           count(doc ->> '$.address') AS addressed, count(doc ->> '$.review') AS reviewed
    FROM staged_deliveries JOIN latest_orders ON _id = order_key GROUP BY user_key
) d ON d.user_key = u._id
WHERE run = 2
