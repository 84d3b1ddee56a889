SELECT u.id, u.yearly_income, coalesce(c.n_cards, 0) AS n_cards,
       coalesce(t.n, 0) AS total_transactions, t.spent AS total_spent, t.first_date, t.last_date
FROM clean_users u
LEFT JOIN (SELECT user_id, count(*) AS n_cards FROM clean_cards GROUP BY user_id) c ON c.user_id = u.id
LEFT JOIN (SELECT client_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS spent,
                  min(transaction_date) AS first_date, max(transaction_date) AS last_date
           FROM clean_transactions GROUP BY client_id) t ON t.client_id = u.id
