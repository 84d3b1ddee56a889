SELECT CAST(month(transaction_date) AS INTEGER) AS month_number,
       rpad(lower(monthname(min(transaction_date))), 9, ' ') AS monthname,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM clean_transactions GROUP BY 1 ORDER BY 1
