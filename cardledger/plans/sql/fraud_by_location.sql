SELECT t.merchant_city, t.merchant_state, count(*) AS fraudulent_transactions
FROM clean_transactions t JOIN clean_labels l ON t.transaction_id = l.transaction_id
WHERE l.fraud_label = 'Yes'
GROUP BY t.merchant_city, t.merchant_state
ORDER BY fraudulent_transactions DESC, t.merchant_city, t.merchant_state
