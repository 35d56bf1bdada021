SELECT courier_key, settlement_year, settlement_month,
       (((2000000 * stars + trips) // (2 * trips))::INTEGER * 0.000001)::DECIMAL(7, 6) AS rating
FROM courier_months WHERE trips > 0
