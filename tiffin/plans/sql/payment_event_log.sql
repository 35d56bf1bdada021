SELECT id AS event_id, event_ts, event_value
FROM bonus_outbox WHERE id >= 0 AND event_type = 'bonus_transaction' AND event_ts IS NOT NULL
