WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS baskets
    FROM (SELECT DISTINCT order_key, product_key FROM items WHERE count > 0)
    WHERE order_key IS NOT NULL AND product_key IS NOT NULL
)
SELECT *, baskets_both * (SELECT count(DISTINCT order_key) FROM members) / (baskets_a * baskets_b) AS lift FROM (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS baskets_both,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM members a JOIN members b ON a.order_key = b.order_key AND a.product_key < b.product_key
    GROUP BY ALL HAVING count(*) >= 3
)
