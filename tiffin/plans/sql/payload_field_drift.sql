SELECT source_table, field.key AS field_name,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS payloads, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM (
    SELECT 'bonus_outbox' AS source_table, event_ts AS seen_at, doc FROM payments
    UNION ALL SELECT 'courier_feed', fetched_at, doc FROM courier_payloads_by_run WHERE run = 2
    UNION ALL SELECT 'delivery_feed', fetched_at, doc FROM delivery_payloads
), json_each(doc) field
GROUP BY ALL
