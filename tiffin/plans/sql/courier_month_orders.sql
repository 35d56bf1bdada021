SELECT courier_key, settlement_year, settlement_month, orders, sales::DECIMAL(24, 2) AS sales, tips::DECIMAL(24, 2) AS tips
FROM courier_months WHERE trips > 0
