WITH spending AS (
    SELECT id AS account_id, order_user_id AS user_key, coalesce(sum(total_sum - bonus_payment), 0)::DECIMAL(24, 2) AS spent
    FROM staged_accounts LEFT JOIN loaded_sales s ON s.user_key = order_user_id AND order_status = 'CLOSED'
    GROUP BY 1, 2
)
SELECT s.*, id AS rank_id, name AS rank_name, bonus_percent,
       (SELECT min(min_payment_threshold) FROM staged_ranks WHERE min_payment_threshold > spent) AS next_threshold
FROM spending s LEFT JOIN staged_ranks ON min_payment_threshold <= spent
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY min_payment_threshold DESC, id DESC) = 1
