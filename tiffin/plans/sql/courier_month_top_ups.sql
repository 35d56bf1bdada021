SELECT courier_key, settlement_year, settlement_month, round(m.pay, 2)::DECIMAL(14, 2) AS pay,
       round(m.pay - coalesce(share * sales, 0), 2)::DECIMAL(14, 2) AS top_up
FROM courier_months m WHERE trips > 0
