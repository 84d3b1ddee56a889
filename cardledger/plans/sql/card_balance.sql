SELECT t.client_id, t.card_id, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_spent, c.credit_limit
FROM clean_transactions t JOIN clean_cards c ON t.card_id = c.id
WHERE t.client_id = 1007 AND t.card_id = 4999
GROUP BY t.client_id, t.card_id, c.credit_limit
