SELECT * FROM (
    SELECT source_table, position,
           CASE WHEN raw_text IS NULL THEN 'missing' WHEN NOT json_valid(raw_text) THEN 'malformed'
                WHEN json_type(raw_text) <> 'OBJECT' THEN 'not_object' END AS problem,
           raw_text
    FROM (
        SELECT 'bonus_outbox', id, event_value FROM bonus_outbox WHERE event_type = 'bonus_transaction'
        UNION ALL SELECT 'courier_feed', feed_offset, payload FROM courier_feed
        UNION ALL SELECT 'delivery_feed', feed_offset, payload FROM delivery_feed
    ) texts(source_table, position, raw_text)
)
WHERE position >= 0 AND problem IS NOT NULL
