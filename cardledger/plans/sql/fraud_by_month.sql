SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
       count(*) FILTER (WHERE l.fraud_label = 'Yes') AS fraudulent,
       count(*) FILTER (WHERE l.fraud_label = 'No') AS non_fraudulent
FROM clean_transactions t JOIN clean_labels l ON t.transaction_id = l.transaction_id
WHERE l.fraud_label IN ('Yes', 'No')
GROUP BY 1 ORDER BY 1
