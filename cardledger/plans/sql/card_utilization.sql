SELECT c.id AS card_id, c.user_id, c.card_type, c.credit_limit,
       CAST(coalesce(s.spent, 0) AS DECIMAL(28,2)) AS total_spent,
       CASE WHEN c.credit_limit IS NOT NULL AND c.credit_limit <> 0
            THEN CAST(coalesce(s.spent, 0) AS DOUBLE) / CAST(c.credit_limit AS DOUBLE) END AS utilization
FROM clean_cards c
LEFT JOIN (SELECT card_id, sum(amount) AS spent FROM clean_transactions GROUP BY card_id) s ON s.card_id = c.id
