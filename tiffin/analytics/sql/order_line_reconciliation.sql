WITH closed AS (SELECT _id AS order_key, order_items FROM latest_orders WHERE final_status = 'CLOSED'),
ordered AS (
    SELECT order_key, line.id AS product_key, true AS listed, sum(line.quantity)::BIGINT AS ordered_units,
           sum(line.quantity * line.price::DECIMAL(24, 2))::DECIMAL(24, 2) AS ordered_sum
    FROM (SELECT order_key, unnest(order_items) AS line FROM closed) WHERE line.id IS NOT NULL GROUP BY 1, 2
),
paid AS (
    SELECT order_key, product_key, sum(count)::BIGINT AS paid_units, sum(total_sum)::DECIMAL(24, 2) AS paid_sum
    FROM valid_items SEMI JOIN closed USING (order_key) GROUP BY 1, 2
)
SELECT order_key, product_key, ordered_units, paid_units, ordered_sum, paid_sum,
       CASE WHEN listed IS NULL THEN 'not_ordered'
            WHEN paid_units IS NULL THEN 'not_paid'
            WHEN ordered_units IS DISTINCT FROM paid_units THEN 'units_differ'
            WHEN ordered_sum IS DISTINCT FROM paid_sum THEN 'amount_differs' END AS issue
FROM ordered FULL JOIN paid USING (order_key, product_key)
WHERE issue IS NOT NULL
