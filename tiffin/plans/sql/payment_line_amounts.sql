SELECT event_id, item_pos, count, price::DECIMAL(15, 2) AS price, total_sum::DECIMAL(24, 2) AS total_sum,
       bonus_payment::DECIMAL(15, 2) AS bonus_payment, bonus_grant::DECIMAL(15, 2) AS bonus_grant
FROM items
