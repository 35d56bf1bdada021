SELECT * EXCLUDE (courier_name, published) FROM courier_payments WHERE orders_count > 0
