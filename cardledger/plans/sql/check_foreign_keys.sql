SELECT 'cards.user_id -> users.id' AS relationship, user_id AS child_value, count(*) AS n_rows
FROM card_accounts a WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card_users u WHERE u.id = a.user_id)
GROUP BY user_id
UNION ALL
SELECT 'transactions.client_id -> users.id', client_id, count(*) FROM card_txns t
WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card_users u WHERE u.id = t.client_id) GROUP BY client_id
UNION ALL
SELECT 'transactions.card_id -> cards.id', card_id, count(*) FROM card_txns t
WHERE card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card_accounts c WHERE c.id = t.card_id) GROUP BY card_id
UNION ALL
SELECT 'charge_requests.card_id -> cards.id', card_id, count(*) FROM charge_requests r
WHERE card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card_accounts c WHERE c.id = r.card_id) GROUP BY card_id
