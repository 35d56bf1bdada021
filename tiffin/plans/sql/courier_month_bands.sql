SELECT courier_key, settlement_year, settlement_month, share::DECIMAL(3, 2) AS share FROM courier_months WHERE trips > 0
