SELECT u.id, u.gender, u.address, count(*) AS total_transactions,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount
FROM clean_users u JOIN clean_transactions t ON u.id = t.client_id
GROUP BY u.id, u.gender, u.address
