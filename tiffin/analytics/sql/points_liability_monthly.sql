WITH moves AS (
    SELECT p.account_id, date_trunc('month', p.event_ts)::DATE AS move_month,
           coalesce(sum(bonus_grant), 0) AS earned, coalesce(sum(bonus_payment), 0) AS spent
    FROM payments p LEFT JOIN valid_items USING (event_id) WHERE p.account_id IS NOT NULL GROUP BY 1, 2
),
calendar AS (
    SELECT unnest(generate_series(min(move_month), max(move_month), INTERVAL 1 MONTH))::DATE AS ledger_month FROM moves
),
balances AS (
    SELECT ledger_month, sum(earned - spent) AS balance,
           sum(earned) FILTER (move_month = ledger_month) AS earned_then,
           sum(spent) FILTER (move_month = ledger_month) AS spent_then
    FROM calendar JOIN moves ON move_month <= ledger_month
    GROUP BY ledger_month, account_id
)
SELECT ledger_month,
       coalesce(sum(earned_then), 0)::DECIMAL(24, 2) AS points_earned,
       coalesce(sum(spent_then), 0)::DECIMAL(24, 2) AS points_spent,
       count(*) FILTER (balance > 0) AS accounts_in_credit,
       sum(greatest(balance, 0))::DECIMAL(24, 2) AS outstanding,
       sum(greatest(-balance, 0))::DECIMAL(24, 2) AS overdrawn
FROM balances GROUP BY 1
