WITH edits AS (
    SELECT *, date_trunc('month', update_ts)::DATE AS edit_month FROM restaurant_versions WHERE menu IS NOT NULL
),
menus AS (
    SELECT price_month, is_closing, _id, menu, bool_or(edit_month = price_month) OVER (PARTITION BY price_month, _id) AS edited
    FROM (SELECT DISTINCT edit_month AS price_month FROM edits), (VALUES (false), (true)) sides(is_closing), edits
    WHERE edit_month < price_month OR is_closing AND edit_month = price_month
    QUALIFY row_number() OVER (PARTITION BY price_month, is_closing, _id ORDER BY update_ts DESC, read_seq DESC) = 1
),
moves AS (
    SELECT price_month, edited,
           arg_max(price, place) FILTER (NOT is_closing)::DOUBLE AS opening,
           arg_max(price, place) FILTER (is_closing)::DOUBLE AS closing
    FROM (
        SELECT *, TRY_CAST(round(entry.price, 2) AS DECIMAL(14, 2)) AS price
        FROM (SELECT *, unnest(menu) AS entry, generate_subscripts(menu, 1) AS place FROM menus)
    )
    WHERE entry._id IS NOT NULL AND entry.name IS NOT NULL AND price > 0
    GROUP BY price_month, edited, _id, entry._id
)
SELECT *, 100 * product(month_factor) OVER (ORDER BY price_month) AS price_index
FROM (
    SELECT price_month, count(opening + closing) AS continuing_products, count(*) - count(opening) AS new_products,
           count(*) - count(closing) AS delisted_products, count(*) FILTER (opening <> closing) AS repriced_products,
           coalesce(exp(avg(ln(closing / opening))), 1) AS month_factor
    FROM moves GROUP BY 1 HAVING bool_or(edited)
)
