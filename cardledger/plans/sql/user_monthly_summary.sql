SELECT client_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_spent
FROM clean_transactions WHERE client_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
