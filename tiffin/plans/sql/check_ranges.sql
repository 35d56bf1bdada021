WITH outcomes(rule, holds) AS (
    SELECT 'rank_percent', bonus_percent >= 0 FROM bonus_ranks WHERE id >= 0
    UNION ALL SELECT 'rank_threshold', min_payment_threshold >= 0 FROM bonus_ranks WHERE id >= 0
    UNION ALL SELECT 'product_price', rounded_price >= 0 FROM latest_entries
    UNION ALL SELECT 'timestamp_year', year(ts) BETWEEN 2022 AND 2499 FROM closing_entries_by_run WHERE run = 2
    UNION ALL SELECT 'delivery_rate', rate BETWEEN 0 AND 5 FROM staged_deliveries
    UNION ALL SELECT 'delivery_tip', tip_sum >= 0 FROM staged_deliveries
    UNION ALL SELECT 'sale_count', count >= 0 FROM items
    UNION ALL SELECT 'sale_price', price >= 0 FROM items
    UNION ALL SELECT 'sale_total', total_sum >= 0 FROM items
    UNION ALL SELECT 'sale_bonus_payment', bonus_payment >= 0 FROM items
    UNION ALL SELECT 'sale_bonus_grant', bonus_grant >= 0 FROM items
)
SELECT rules.rule, count(*) FILTER (holds) AS passed, count(*) FILTER (NOT holds) AS failed,
       count(outcomes.rule) - count(holds) AS unknown
FROM unnest([
    'rank_percent', 'rank_threshold', 'product_price', 'timestamp_year', 'delivery_rate', 'delivery_tip',
    'sale_count', 'sale_price', 'sale_total', 'sale_bonus_payment', 'sale_bonus_grant'
]) rules(rule) LEFT JOIN outcomes ON outcomes.rule = rules.rule
GROUP BY 1
