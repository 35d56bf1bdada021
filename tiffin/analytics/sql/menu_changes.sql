WITH steps AS (
    SELECT _id AS restaurant_key, update_ts AS changed_at, lag(update_ts) OVER (PARTITION BY _id ORDER BY update_ts) AS before
    FROM restaurant_edits WHERE menu IS NOT NULL QUALIFY before IS NOT NULL
),
listed AS (
    SELECT restaurant_key AS owner, active_from, product_key, product_price FROM menu_entries WHERE product_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY restaurant_key, active_from, product_key ORDER BY menu_pos DESC) = 1
)
SELECT restaurant_key, changed_at, product_key,
       CASE WHEN o.owner IS NULL THEN 'added' WHEN n.owner IS NULL THEN 'removed'
            WHEN o.product_price IS DISTINCT FROM n.product_price THEN 'repriced' END AS change,
       o.product_price AS old_price, n.product_price AS new_price
FROM (FROM steps JOIN listed ON owner = restaurant_key AND active_from = before) o
FULL JOIN (FROM steps JOIN listed ON owner = restaurant_key AND active_from = changed_at) n
    USING (restaurant_key, changed_at, product_key)
WHERE change IS NOT NULL
