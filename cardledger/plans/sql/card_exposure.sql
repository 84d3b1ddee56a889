SELECT c.id AS card_id, CAST(coalesce(s.spent, 0) AS DECIMAL(28,2)) AS total_spent, c.credit_limit
FROM clean_cards c
LEFT JOIN (SELECT card_id, sum(amount) AS spent FROM clean_transactions GROUP BY card_id) s ON s.card_id = c.id
