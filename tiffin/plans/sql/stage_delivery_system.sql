WITH seen AS (
    SELECT run, 'courier_feed' AS source_table, feed_offset, courier_key AS object_id
    FROM courier_feed_by_run LEFT JOIN courier_payloads_by_run USING (run, feed_offset)
    UNION ALL SELECT run, 'delivery_feed', feed_offset, delivery_key
    FROM delivery_feed_by_run LEFT JOIN accepted_deliveries_by_run USING (run, feed_offset)
),
arrivals AS (SELECT source_table, feed_offset, object_id, min(run) AS run FROM seen GROUP BY ALL)
SELECT run_no, source_table,
       count(*) FILTER (run = run_no) AS read_rows,
       count(*) FILTER (run = run_no AND object_id IS NULL) AS dropped_rows,
       count(DISTINCT object_id) FILTER (run <= run_no) AS stored_rows,
       coalesce(max(feed_offset) FILTER (run <= run_no), -1) AS last_loaded_offset
FROM (SELECT * FROM unnest([1, 2, 3]) r(run_no), unnest(['courier_feed', 'delivery_feed']) s(source_table))
LEFT JOIN arrivals USING (source_table)
GROUP BY ALL
