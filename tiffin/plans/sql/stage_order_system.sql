WITH arrivals AS (
    SELECT *, min(run) OVER (PARTITION BY source_table, _id) AS first_run
    FROM (SELECT *, CASE WHEN update_ts < TIMESTAMP '2024-03-01' THEN 1 ELSE 2 END AS run FROM document_versions)
)
SELECT run_no, source_table,
       count(*) FILTER (run = run_no) AS read_versions,
       count(DISTINCT _id) FILTER (first_run = run_no) AS inserted_rows,
       count(DISTINCT _id) FILTER (run = run_no AND first_run < run_no) AS updated_rows,
       count(DISTINCT _id) FILTER (run <= run_no) AS stored_rows,
       coalesce(max(update_ts) FILTER (run <= run_no), TIMESTAMP '2022-01-01') AS last_loaded_ts
FROM (SELECT * FROM unnest([1, 2, 3]) r(run_no), unnest(['user_docs', 'restaurant_docs', 'order_docs']) s(source_table))
LEFT JOIN arrivals USING (source_table)
GROUP BY ALL
