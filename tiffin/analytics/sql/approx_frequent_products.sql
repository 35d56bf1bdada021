SELECT product_key AS product_id, count(*) AS items_estimate, (sum(count(*)) OVER ())::BIGINT AS total_items
FROM items WHERE product_key IS NOT NULL
GROUP BY 1 QUALIFY items_estimate > 0.002 * total_items
