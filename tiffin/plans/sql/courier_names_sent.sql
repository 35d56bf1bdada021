SELECT feed_offset, courier_key, courier_name FROM courier_payloads_by_run WHERE run = 2
