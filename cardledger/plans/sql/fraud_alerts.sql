SELECT transaction_id AS alert_id, transaction_id, CAST(received_at AS TIMESTAMP) AS alert_time,
       'Fraudulent Transaction Detected' AS alert_message
FROM label_classified WHERE reason IS NULL AND fraud_label = 'Yes'
