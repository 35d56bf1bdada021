SELECT read_seq, _id AS object_id, update_ts FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01'
