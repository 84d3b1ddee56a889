SELECT client_id, CAST(year(transaction_date) AS INTEGER) AS year, count(*) AS total_transaction,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       CAST(sum(amount) AS DOUBLE) / CAST(nullif(count(amount), 0) AS DOUBLE) AS average_transaction
FROM clean_transactions GROUP BY 1, 2
