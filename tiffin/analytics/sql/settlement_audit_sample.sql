SELECT _id AS order_key, restaurant_key, date_trunc('month', date)::DATE AS order_month, cost,
       count(*) OVER stratum AS stratum_orders, stratum_orders / least(stratum_orders, 5) AS weight
FROM closed_orders WHERE restaurant_key IS NOT NULL
WINDOW stratum AS (PARTITION BY restaurant_key, date_trunc('month', date))
QUALIFY row_number() OVER (stratum ORDER BY sha256(_id)) <= 5
