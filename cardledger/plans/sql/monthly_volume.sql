SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM clean_transactions GROUP BY 1 ORDER BY 1
