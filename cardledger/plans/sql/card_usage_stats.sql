SELECT c.id AS card_id, c.card_type, c.expires, c.credit_limit, count(*) AS total_transactions,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_spent
FROM clean_cards c JOIN clean_transactions t ON c.id = t.card_id
GROUP BY c.id, c.card_type, c.expires, c.credit_limit
