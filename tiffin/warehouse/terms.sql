-- The warehouse's common terms in DuckDB SQL, over views named after the eight feeds.
-- A name ending in _by_run holds two independent loads: run 1 sees the sources as of the cutover, run 2 all rows.
WITH RECURSIVE
runs(run, moment) AS (VALUES (1, TIMESTAMP '2024-03-01'), (2, TIMESTAMP 'infinity')),
notation AS (
    SELECT '-?(0|[1-9][0-9]*)' AS whole_number,
           '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?' AS any_number,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?' AS clock_time
),

-- Sources
outbox_by_run AS (
    SELECT run, o.* FROM runs, bonus_outbox o WHERE id >= 0
    QUALIFY NOT coalesce(bool_or(event_ts >= moment) OVER (PARTITION BY run ORDER BY id), false)
),
courier_feed_by_run AS (
    SELECT run, f.*, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM runs, courier_feed f WHERE feed_offset >= 0
    QUALIFY NOT bool_or(fetched_at >= moment) OVER (PARTITION BY run ORDER BY feed_offset)
),
delivery_feed_by_run AS (
    SELECT run, f.*, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM runs, delivery_feed f WHERE feed_offset >= 0
    QUALIFY NOT bool_or(fetched_at >= moment) OVER (PARTITION BY run ORDER BY feed_offset)
),
user_versions AS (SELECT DISTINCT * FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01'),
restaurant_versions AS (SELECT DISTINCT * FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01'),
order_versions AS (
    SELECT DISTINCT *, d.restaurant.id AS restaurant_key, d."user".id AS user_key
    FROM order_docs d WHERE update_ts > TIMESTAMP '2022-01-01'
),
document_versions AS (
    SELECT 'user_docs' AS source_table, _id, update_ts FROM user_versions
    UNION ALL SELECT 'restaurant_docs', _id, update_ts FROM restaurant_versions
    UNION ALL SELECT 'order_docs', _id, update_ts FROM order_versions
),
restaurant_edits AS (
    SELECT * FROM restaurant_versions
    QUALIFY row_number() OVER (PARTITION BY _id, update_ts ORDER BY read_seq DESC) = 1
),

-- Staging
staged_ranks AS (
    SELECT * FROM bonus_ranks
    WHERE id >= 0 AND length(name) <= 2048 AND bonus_percent >= 0 AND min_payment_threshold >= 0
),
staged_accounts AS (SELECT * FROM bonus_users WHERE id >= 0 AND order_user_id IS NOT NULL),
staged_events AS (
    SELECT * FROM bonus_outbox
    WHERE id >= 0 AND event_ts IS NOT NULL AND event_type IS NOT NULL AND event_value IS NOT NULL
),
latest_users_by_run AS (
    SELECT run, v.* FROM runs JOIN user_versions v ON update_ts < moment
    QUALIFY row_number() OVER (PARTITION BY run, _id ORDER BY update_ts DESC, read_seq DESC) = 1
),
latest_restaurants_by_run AS (
    SELECT run, v.* FROM runs JOIN restaurant_versions v ON update_ts < moment
    QUALIFY row_number() OVER (PARTITION BY run, _id ORDER BY update_ts DESC, read_seq DESC) = 1
),
latest_orders_by_run AS (
    SELECT run, v.* FROM runs JOIN order_versions v ON update_ts < moment
    QUALIFY row_number() OVER (PARTITION BY run, _id ORDER BY update_ts DESC, read_seq DESC) = 1
),
courier_payloads_by_run AS (
    SELECT *, doc ->> '$._id' AS courier_key, doc ->> '$.name' AS courier_name
    FROM courier_feed_by_run WHERE json_type(doc) = 'OBJECT'
),
staged_couriers_by_run AS (
    SELECT * FROM courier_payloads_by_run WHERE courier_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, courier_key ORDER BY feed_offset DESC) = 1
),
delivery_payloads_by_run AS (
    SELECT run, feed_offset, fetched_at, doc,
           doc ->> '$.delivery_id' AS delivery_key,
           doc ->> '$.order_id' AS order_key,
           doc ->> '$.courier_id' AS courier_key,
           CASE WHEN regexp_full_match(doc ->> '$.order_ts', clock_time)
                THEN TRY_CAST(doc ->> '$.order_ts' AS TIMESTAMP) END AS order_ts,
           CASE WHEN regexp_full_match(doc ->> '$.delivery_ts', clock_time)
                THEN TRY_CAST(doc ->> '$.delivery_ts' AS TIMESTAMP) END AS delivery_ts,
           CASE WHEN regexp_full_match(doc ->> '$.rate', whole_number)
                THEN TRY_CAST(doc ->> '$.rate' AS INTEGER) END AS rate,
           CASE WHEN regexp_full_match(doc ->> '$.tip_sum', any_number)
                THEN round(TRY_CAST(doc ->> '$.tip_sum' AS DECIMAL(27, 15)), 2) END AS tip_sum
    FROM delivery_feed_by_run, notation WHERE json_type(doc) = 'OBJECT'
),
accepted_deliveries_by_run AS (
    SELECT * FROM delivery_payloads_by_run
    WHERE delivery_key IS NOT NULL AND order_ts >= TIMESTAMP '2020-01-01' AND order_ts < TIMESTAMP '2050-01-01'
),
staged_deliveries_by_run AS (
    SELECT * FROM accepted_deliveries_by_run
    QUALIFY row_number() OVER (PARTITION BY run, delivery_key ORDER BY feed_offset DESC) = 1
),
payments_by_run AS (
    SELECT run, id AS event_id, event_ts, event_value, doc, doc ->> '$.order_id' AS order_key,
           CASE WHEN regexp_full_match(doc ->> '$.user_id', whole_number)
                THEN TRY_CAST(doc ->> '$.user_id' AS BIGINT) END AS account_id
    FROM (SELECT *, CASE WHEN json_valid(event_value) THEN event_value::JSON END AS doc FROM outbox_by_run), notation
    WHERE event_type = 'bonus_transaction' AND event_ts IS NOT NULL AND json_type(doc) = 'OBJECT'
),
items_by_run AS (
    SELECT run, event_id, event_ts, order_key, account_id, item_pos::INTEGER AS item_pos,
           item ->> '$.product_id' AS product_key,
           CASE WHEN regexp_full_match(item ->> '$.quantity', whole_number)
                THEN TRY_CAST(item ->> '$.quantity' AS INTEGER) END AS count,
           CASE WHEN regexp_full_match(item ->> '$.price', any_number)
                THEN TRY_CAST(item ->> '$.price' AS DECIMAL(27, 15)) END AS exact_price,
           round(exact_price, 2) AS price,
           round(count * exact_price, 2) AS total_sum,
           CASE WHEN regexp_full_match(item ->> '$.bonus_payment', any_number)
                THEN round(TRY_CAST(item ->> '$.bonus_payment' AS DECIMAL(27, 15)), 2) END AS bonus_payment,
           CASE WHEN regexp_full_match(item ->> '$.bonus_grant', any_number)
                THEN round(TRY_CAST(item ->> '$.bonus_grant' AS DECIMAL(27, 15)), 2) END AS bonus_grant
    FROM (
        SELECT * EXCLUDE (doc, event_value, listed), unnest(listed) AS item, generate_subscripts(listed, 1) - 1 AS item_pos
        FROM (SELECT *, json_extract(doc, '$.product_payments[*]') AS listed FROM payments_by_run)
    ), notation
),

-- Detail
users_by_run AS (
    SELECT run, _id AS user_key, name AS user_name, login AS user_login
    FROM latest_users_by_run WHERE name IS NOT NULL AND login IS NOT NULL
),
restaurants_by_run AS (
    SELECT run, _id AS restaurant_key, name AS restaurant_name, update_ts AS active_from
    FROM latest_restaurants_by_run WHERE name IS NOT NULL
),
closing_entries_by_run AS (
    SELECT run, _id AS order_key, (place - 1)::INTEGER AS status_pos, entry.status AS status,
           date_trunc('second', entry.dttm) AS ts
    FROM (SELECT run, _id, unnest(statuses) AS entry, generate_subscripts(statuses, 1) AS place FROM latest_orders_by_run)
    WHERE entry.status IN ('CLOSED', 'CANCELLED')
),
timestamps_by_run AS (
    SELECT DISTINCT run, ts AS order_ts FROM closing_entries_by_run WHERE year(ts) BETWEEN 2022 AND 2499
),
couriers_by_run AS (SELECT run, courier_key, courier_name FROM staged_couriers_by_run WHERE courier_name IS NOT NULL),
menu_entries AS (
    SELECT _id AS restaurant_key, update_ts AS active_from, menu_pos::INTEGER AS menu_pos,
           entry._id AS product_key, entry.name AS product_name, round(entry.price, 2) AS rounded_price,
           TRY_CAST(rounded_price AS DECIMAL(14, 2)) AS product_price,
           coalesce(product_key IS NOT NULL AND product_name IS NOT NULL AND product_price >= 0, false) AS is_valid
    FROM (SELECT _id, update_ts, unnest(menu) AS entry, generate_subscripts(menu, 1) - 1 AS menu_pos FROM restaurant_edits)
),
latest_entries_by_run AS (
    SELECT run, e.* FROM latest_restaurants_by_run r JOIN menu_entries e
    ON e.restaurant_key = r._id AND e.active_from = r.update_ts
),
products_by_run AS (
    SELECT e.* FROM latest_entries_by_run e SEMI JOIN restaurants_by_run USING (run, restaurant_key) WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY run, product_key ORDER BY e.active_from DESC, restaurant_key DESC, menu_pos DESC
    ) = 1
),
valid_orders_by_run AS (
    SELECT run, _id AS order_key, final_status AS order_status, user_key, restaurant_key,
           date_trunc('second', date) AS order_ts, update_ts
    FROM latest_orders_by_run
    WHERE final_status IS NOT NULL AND date IS NOT NULL AND user_key IS NOT NULL AND restaurant_key IS NOT NULL
),
orders_by_run AS (
    SELECT * EXCLUDE (update_ts, active_from) FROM valid_orders_by_run
    JOIN users_by_run USING (run, user_key)
    JOIN restaurants_by_run USING (run, restaurant_key)
    JOIN timestamps_by_run USING (run, order_ts)
),
valid_deliveries_by_run AS (
    SELECT run, delivery_key, order_key, courier_key, date_trunc('second', order_ts) AS order_ts,
           TRY_CAST(tip_sum AS DECIMAL(14, 2)) AS tip_sum, TRY_CAST(rate AS SMALLINT) AS rate
    FROM staged_deliveries_by_run
    WHERE order_key IS NOT NULL AND courier_key IS NOT NULL AND rate BETWEEN 0 AND 5
      AND TRY_CAST(tip_sum AS DECIMAL(14, 2)) >= 0
),
deliveries_by_run AS (
    SELECT * FROM valid_deliveries_by_run
    SEMI JOIN couriers_by_run USING (run, courier_key)
    SEMI JOIN orders_by_run USING (run, order_key)
    SEMI JOIN timestamps_by_run USING (run, order_ts)
),
valid_items_by_run AS (
    SELECT * FROM (
        SELECT * EXCLUDE (exact_price) REPLACE (
            TRY_CAST(price AS DECIMAL(14, 2)) AS price, TRY_CAST(total_sum AS DECIMAL(14, 2)) AS total_sum,
            TRY_CAST(bonus_payment AS DECIMAL(14, 2)) AS bonus_payment,
            TRY_CAST(bonus_grant AS DECIMAL(14, 2)) AS bonus_grant
        ) FROM items_by_run
    )
    WHERE order_key IS NOT NULL AND product_key IS NOT NULL
      AND count >= 0 AND price >= 0 AND total_sum >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0
),
sales_by_run AS (
    SELECT * FROM valid_items_by_run
    JOIN orders_by_run USING (run, order_key)
    SEMI JOIN products_by_run USING (run, product_key)
),

-- Reports
settlements_by_run AS (
    SELECT run, restaurant_key AS restaurant_id, restaurant_name, order_ts::DATE AS settlement_date,
           count(DISTINCT order_key)::INTEGER AS orders_count,
           sum(total_sum)::DECIMAL(14, 2) AS orders_total_sum,
           sum(bonus_payment)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
           sum(bonus_grant)::DECIMAL(14, 2) AS orders_bonus_granted_sum,
           round(0.25 * sum(total_sum), 2)::DECIMAL(14, 2) AS order_processing_fee,
           round(0.75 * sum(total_sum) - sum(bonus_payment), 2)::DECIMAL(14, 2) AS restaurant_reward_sum,
           restaurant_reward_sum >= 0 AND year(settlement_date) BETWEEN 2022 AND 2049 AS published
    FROM sales_by_run WHERE order_status = 'CLOSED' GROUP BY 1, 2, 3, 4
),
valued_deliveries_by_run AS (
    SELECT *, year(order_ts)::SMALLINT AS settlement_year, month(order_ts)::SMALLINT AS settlement_month
    FROM deliveries_by_run
    LEFT JOIN (SELECT run, order_key, sum(total_sum) AS total_sum FROM sales_by_run GROUP BY ALL) USING (run, order_key)
),
courier_months_by_run AS (
    SELECT run, courier_key, courier_name, settlement_year, settlement_month,
           count(DISTINCT order_key) AS orders, count(rate) AS trips, sum(rate) AS stars,
           sum(total_sum) AS sales, sum(tip_sum) AS tips,
           CASE WHEN stars < 4 * trips THEN 1 WHEN 10 * stars < 45 * trips THEN 2
                WHEN 10 * stars < 49 * trips THEN 3 ELSE 4 END AS band,
           [0.05, 0.07, 0.08, 0.10][band] AS share, [100, 150, 175, 200][band] AS minimum,
           greatest(share * sales, minimum) AS pay
    FROM couriers_by_run LEFT JOIN valued_deliveries_by_run USING (run, courier_key) GROUP BY 1, 2, 3, 4, 5
),
courier_payments_by_run AS (
    SELECT run, courier_key, courier_name, settlement_year, settlement_month,
           orders::INTEGER AS orders_count,
           sales::DECIMAL(14, 2) AS orders_total_sum,
           (((200 * stars + trips) // (2 * trips))::INTEGER * 0.01)::DECIMAL(3, 2) AS rate_avg,
           round(0.25 * sales, 2)::DECIMAL(14, 2) AS order_processing_fee,
           round(pay, 2)::DECIMAL(14, 2) AS courier_order_sum,
           tips::DECIMAL(14, 2) AS courier_tips_sum,
           round(pay + 0.95 * tips, 2)::DECIMAL(14, 2) AS courier_reward_sum,
           sales IS NOT NULL AND settlement_year BETWEEN 2022 AND 2050 AS published
    FROM courier_months_by_run
),

-- Histories from all document versions
name_history AS (
    SELECT *, lead(active_from, 1, TIMESTAMP '2099-12-31') OVER (PARTITION BY restaurant_id ORDER BY active_from) AS active_to
    FROM (
        SELECT _id AS restaurant_id, update_ts AS active_from, name AS restaurant_name
        FROM restaurant_edits WHERE name IS NOT NULL
        QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY _id ORDER BY update_ts)
    )
),
price_history AS (
    SELECT *, lead(active_from, 1, TIMESTAMP '2099-12-31') OVER (PARTITION BY product_id ORDER BY active_from) AS active_to
    FROM (
        SELECT product_key AS product_id, active_from, product_name, product_price, restaurant_key
        FROM menu_entries WHERE is_valid
        QUALIFY row_number() OVER (PARTITION BY product_key, active_from ORDER BY restaurant_key DESC, menu_pos DESC) = 1
    )
),

-- The versioned dimensions of one warehouse that went through both runs
restaurant_rows AS (
    SELECT *, lead(active_from, 1, TIMESTAMP '2099-12-31') OVER (PARTITION BY restaurant_key ORDER BY run) AS active_to
    FROM (
        SELECT * FROM restaurants_by_run
        QUALIFY restaurant_name IS DISTINCT FROM lag(restaurant_name) OVER (PARTITION BY restaurant_key ORDER BY run)
    )
),
product_rows AS (
    SELECT *, lead(active_from, 1, TIMESTAMP '2099-12-31') OVER (PARTITION BY product_id ORDER BY active_from) AS active_to
    FROM (
        SELECT run, product_key AS product_id, product_name, product_price, restaurant_key, active_from
        FROM latest_entries_by_run e
        WHERE is_valid AND EXISTS (FROM restaurant_rows r WHERE r.restaurant_key = e.restaurant_key AND r.run <= e.run)
        QUALIFY row_number() OVER (
            PARTITION BY product_key, active_from ORDER BY restaurant_key DESC, menu_pos DESC, run
        ) = 1
    )
),

-- One load of all rows
latest_orders AS (SELECT * EXCLUDE (run) FROM latest_orders_by_run WHERE run = 2),
closed_orders AS (SELECT * FROM latest_orders WHERE final_status = 'CLOSED' AND date IS NOT NULL),
delivery_payloads AS (SELECT * EXCLUDE (run) FROM delivery_payloads_by_run WHERE run = 2),
staged_deliveries AS (SELECT * EXCLUDE (run) FROM staged_deliveries_by_run WHERE run = 2),
payments AS (SELECT * EXCLUDE (run) FROM payments_by_run WHERE run = 2),
items AS (SELECT * EXCLUDE (run) FROM items_by_run WHERE run = 2),
valid_items AS (SELECT * EXCLUDE (run) FROM valid_items_by_run WHERE run = 2),
valid_orders AS (SELECT * EXCLUDE (run) FROM valid_orders_by_run WHERE run = 2),
valid_deliveries AS (SELECT * EXCLUDE (run) FROM valid_deliveries_by_run WHERE run = 2),
latest_entries AS (SELECT * EXCLUDE (run) FROM latest_entries_by_run WHERE run = 2),
loaded_users AS (SELECT * EXCLUDE (run) FROM users_by_run WHERE run = 2),
loaded_restaurants AS (SELECT * EXCLUDE (run) FROM restaurants_by_run WHERE run = 2),
loaded_timestamps AS (SELECT * EXCLUDE (run) FROM timestamps_by_run WHERE run = 2),
loaded_couriers AS (SELECT * EXCLUDE (run) FROM couriers_by_run WHERE run = 2),
loaded_products AS (SELECT * EXCLUDE (run) FROM products_by_run WHERE run = 2),
loaded_orders AS (SELECT * EXCLUDE (run) FROM orders_by_run WHERE run = 2),
loaded_deliveries AS (SELECT * EXCLUDE (run) FROM valued_deliveries_by_run WHERE run = 2),
loaded_sales AS (SELECT * EXCLUDE (run) FROM sales_by_run WHERE run = 2),
settlements AS (SELECT * EXCLUDE (run) FROM settlements_by_run WHERE run = 2),
courier_months AS (SELECT * EXCLUDE (run) FROM courier_months_by_run WHERE run = 2),
courier_payments AS (SELECT * EXCLUDE (run) FROM courier_payments_by_run WHERE run = 2)
