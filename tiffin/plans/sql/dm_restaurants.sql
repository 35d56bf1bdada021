SELECT restaurant_key AS restaurant_id, restaurant_name, active_from, active_to FROM restaurant_rows
