SELECT s.mcc, m.description, s.labelled, s.fraudulent, s.fraud_rate
FROM (SELECT t.mcc, count(*) AS labelled, count(*) FILTER (WHERE l.fraud_label = 'Yes') AS fraudulent,
             CAST(count(*) FILTER (WHERE l.fraud_label = 'Yes') AS DOUBLE) / count(*) AS fraud_rate
      FROM clean_transactions t JOIN clean_labels l ON t.transaction_id = l.transaction_id
      WHERE l.fraud_label IN ('Yes', 'No') GROUP BY t.mcc) s
LEFT JOIN clean_merchants m ON m.merchant_id = s.mcc
