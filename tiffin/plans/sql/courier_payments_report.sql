SELECT * FROM courier_payments
