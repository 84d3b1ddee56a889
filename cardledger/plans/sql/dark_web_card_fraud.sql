SELECT c.card_on_dark_web, c.card_type, count(*) AS labelled,
       count(*) FILTER (WHERE l.fraud_label = 'Yes') AS fraudulent,
       CAST(count(*) FILTER (WHERE l.fraud_label = 'Yes') AS DOUBLE) / count(*) AS fraud_rate
FROM clean_transactions t
JOIN clean_labels l ON t.transaction_id = l.transaction_id
JOIN clean_cards c ON t.card_id = c.id
WHERE l.fraud_label IN ('Yes', 'No')
GROUP BY c.card_on_dark_web, c.card_type
