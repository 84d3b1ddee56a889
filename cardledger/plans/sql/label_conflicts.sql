SELECT transaction_id, count(*) AS n_deliveries,
       count(DISTINCT fraud_label) + max(CASE WHEN fraud_label IS NULL THEN 1 ELSE 0 END) AS n_labels
FROM label_entries WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
