SELECT c.id AS card_id, c.user_id, CAST(coalesce(s.spent, 0) AS DECIMAL(28,2)) AS total_spent,
       c.credit_limit, CAST(coalesce(s.spent, 0) - c.credit_limit AS DECIMAL(28,2)) AS excess
FROM clean_cards c
LEFT JOIN (SELECT card_id, sum(amount) AS spent FROM clean_transactions GROUP BY card_id) s ON s.card_id = c.id
WHERE c.credit_limit IS NOT NULL AND coalesce(s.spent, 0) > c.credit_limit
ORDER BY excess DESC, card_id
