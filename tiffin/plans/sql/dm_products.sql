SELECT * EXCLUDE (run) FROM product_rows
