WITH seen AS (
    SELECT run, 'bonus_ranks' AS source_table, id, id IN (SELECT id FROM staged_ranks) AS accepted FROM runs, bonus_ranks
    UNION ALL SELECT run, 'bonus_users', id, id IN (SELECT id FROM staged_accounts) FROM runs, bonus_users
    UNION ALL SELECT run, 'bonus_outbox', id, id IN (SELECT id FROM staged_events) FROM outbox_by_run
),
arrivals AS (SELECT source_table, id, accepted, min(run) AS run FROM seen WHERE id >= 0 GROUP BY ALL)
SELECT run_no, source_table,
       count(*) FILTER (run = run_no) AS read_rows,
       count(*) FILTER (run = run_no AND NOT accepted) AS rejected_rows,
       count(*) FILTER (run <= run_no AND accepted) AS stored_rows,
       coalesce(max(id) FILTER (run <= run_no), -1) AS last_loaded_id
FROM (SELECT * FROM unnest([1, 2, 3]) r(run_no), unnest(['bonus_ranks', 'bonus_users', 'bonus_outbox']) s(source_table))
LEFT JOIN arrivals USING (source_table)
GROUP BY ALL
