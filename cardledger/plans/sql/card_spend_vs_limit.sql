SELECT t.client_id, t.card_id, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_spent, c.credit_limit
FROM clean_transactions t JOIN clean_cards c ON t.card_id = c.id
GROUP BY t.client_id, t.card_id, c.credit_limit
ORDER BY total_spent ASC NULLS LAST, t.client_id ASC NULLS LAST, t.card_id
