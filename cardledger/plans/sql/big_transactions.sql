SELECT u.id, t.transaction_id, t.transaction_date, t.amount, t.merchant_city, t.merchant_state, t.zip,
       m.description
FROM clean_transactions t
LEFT JOIN clean_users u ON t.client_id = u.id
LEFT JOIN clean_merchants m ON t.merchant_id = m.merchant_id
WHERE t.amount > 10000
ORDER BY t.amount DESC, t.transaction_id, t.transaction_date
