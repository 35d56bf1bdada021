SELECT *, points_spent > 0 AND points_spent > balance - points_earned + points_spent AS overdrawn FROM (
    SELECT *, (sum(points_earned - points_spent) OVER (PARTITION BY account_id ORDER BY event_ts, event_id))
        ::DECIMAL(24, 2) AS balance
    FROM (
        SELECT event_id, p.account_id, p.event_ts, coalesce(sum(bonus_payment), 0)::DECIMAL(24, 2) AS points_spent,
               coalesce(sum(bonus_grant), 0)::DECIMAL(24, 2) AS points_earned
        FROM payments p LEFT JOIN valid_items USING (event_id)
        WHERE p.account_id IS NOT NULL GROUP BY ALL
    )
)
