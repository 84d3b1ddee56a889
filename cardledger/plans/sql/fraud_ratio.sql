SELECT count(*) FILTER (WHERE fraud_label = 'Yes') AS fraudulent,
       count(*) FILTER (WHERE fraud_label = 'No') AS non_fraudulent,
       100.0 * count(*) FILTER (WHERE fraud_label = 'Yes')
         / CAST(nullif(count(*) FILTER (WHERE fraud_label = 'No'), 0) AS DOUBLE) AS percentage
FROM clean_labels
