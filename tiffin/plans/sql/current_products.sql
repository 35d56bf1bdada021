SELECT * EXCLUDE (run, active_to) FROM product_rows WHERE active_to = TIMESTAMP '2099-12-31'
