SELECT * FROM bonus_outbox WHERE id > -1
