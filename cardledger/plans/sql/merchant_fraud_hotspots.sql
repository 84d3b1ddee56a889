SELECT * FROM (
  SELECT m.merchant_id, m.mcc, m.labelled, m.fraudulent,
         CAST(m.fraudulent AS DOUBLE) / m.labelled AS fraud_rate, c.category_fraud_rate,
         (CAST(m.fraudulent AS DOUBLE) / m.labelled) / c.category_fraud_rate AS lift
  FROM (SELECT t.merchant_id, t.mcc, count(*) AS labelled, count(*) FILTER (WHERE l.fraud_label = 'Yes') AS fraudulent
        FROM clean_transactions t JOIN clean_labels l ON t.transaction_id = l.transaction_id
        WHERE l.fraud_label IN ('Yes', 'No') GROUP BY t.merchant_id, t.mcc) m
  JOIN (SELECT t.mcc, CAST(count(*) FILTER (WHERE l.fraud_label = 'Yes') AS DOUBLE) / count(*) AS category_fraud_rate
        FROM clean_transactions t JOIN clean_labels l ON t.transaction_id = l.transaction_id
        WHERE l.fraud_label IN ('Yes', 'No') GROUP BY t.mcc) c
    ON m.mcc IS NOT DISTINCT FROM c.mcc
  WHERE m.labelled >= 20 AND m.fraudulent > 0)
WHERE lift >= 3.0
ORDER BY lift DESC, merchant_id
