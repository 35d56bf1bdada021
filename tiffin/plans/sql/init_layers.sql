SELECT layer, table_name,
       CASE WHEN table_name = 'bonussystem_ranks' THEN (SELECT count(*) FROM staged_ranks)
            WHEN layer = 'stg' AND table_name = 'srv_wf_settings'
                THEN (SELECT least(count(*), 1) FROM bonus_ranks WHERE id >= 0)
            ELSE 0 END AS rows_after_setup,
       0::BIGINT AS rows_after_reset
FROM (
    SELECT 'stg' AS layer, unnest([
        'bonussystem_ranks', 'bonussystem_users', 'bonussystem_events', 'ordersystem_users', 'ordersystem_restaurants',
        'ordersystem_orders', 'deliverysystem_couriers', 'deliverysystem_deliveries', 'srv_wf_settings'
    ]) AS table_name
    UNION ALL SELECT 'dds', unnest([
        'dm_users', 'dm_restaurants', 'dm_timestamps', 'dm_couriers', 'dm_products', 'dm_orders', 'dm_deliveries',
        'fct_product_sales', 'srv_wf_settings'
    ])
    UNION ALL SELECT 'cdm', unnest(['dm_settlement_report', 'dm_courier_payments_report'])
)
