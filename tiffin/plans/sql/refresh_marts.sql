WITH reports AS (
    SELECT run, 'settlement_report' AS report, published, restaurant_reward_sum AS reward FROM settlements_by_run
    UNION ALL SELECT run, 'courier_payments_report', published, courier_reward_sum FROM courier_payments_by_run
)
SELECT run AS refresh_no, report,
       count(*) FILTER (published) AS published_rows,
       count(*) FILTER (NOT published) AS quarantined_rows,
       coalesce(sum(reward) FILTER (published), 0)::DECIMAL(24, 2) AS reward_total
FROM (SELECT run, unnest(['settlement_report', 'courier_payments_report']) AS report FROM runs)
LEFT JOIN reports USING (run, report)
GROUP BY ALL
