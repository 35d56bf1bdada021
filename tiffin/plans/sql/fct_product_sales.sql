SELECT event_id, item_pos, order_key, product_key, count, price, total_sum, bonus_payment, bonus_grant FROM loaded_sales
