SELECT *, (per_delivery_pay - monthly_pay)::DECIMAL(14, 2) AS extra_cost FROM (
    SELECT courier_key, settlement_year, settlement_month, count(*) AS deliveries, (100 * share)::INTEGER AS band_percent,
           round(pay, 2)::DECIMAL(14, 2) AS monthly_pay,
           round(sum(greatest(share * total_sum, minimum)), 2)::DECIMAL(14, 2) AS per_delivery_pay
    FROM courier_months JOIN loaded_deliveries USING (courier_key, settlement_year, settlement_month)
    GROUP BY ALL
)
