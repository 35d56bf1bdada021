WITH RECURSIVE ranked AS (
    SELECT source_table, update_ts,
           row_number() OVER (PARTITION BY source_table ORDER BY update_ts) AS place,
           count(*) OVER (PARTITION BY source_table ORDER BY update_ts) AS drained
    FROM document_versions
),
batches AS (
    SELECT source_table, 0 AS batch_no, NULL::TIMESTAMP AS cursor_before, TIMESTAMP '2022-01-01' AS cursor_after,
           0::BIGINT AS versions, 0::BIGINT AS drained, count(*) AS total, least(10000, (count(*) + 19) // 20) AS size
    FROM document_versions GROUP BY 1
    UNION ALL
    SELECT b.source_table, batch_no + 1, cursor_after, r.update_ts, r.drained - b.drained, r.drained, total, size
    FROM batches b JOIN ranked r ON r.source_table = b.source_table AND r.place = least(b.drained + size, total)
    WHERE b.drained < total
)
SELECT source_table, batch_no, cursor_before, cursor_after, versions FROM batches WHERE batch_no > 0
