SELECT product_id, p.active_from, p.restaurant_key, restaurant_name, r.active_from AS name_since
FROM product_rows p ASOF JOIN restaurant_rows r ON r.restaurant_key = p.restaurant_key AND p.run >= r.run
