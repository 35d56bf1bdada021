SELECT source_table, _id AS object_id, max(update_ts) AS update_ts FROM document_versions GROUP BY 1, 2
