SELECT event_ts::DATE AS event_date, event_type, count(*) AS events, min(id) AS min_id, max(id) AS max_id,
       sum(strlen(event_value))::BIGINT AS payload_bytes
FROM staged_events GROUP BY 1, 2
