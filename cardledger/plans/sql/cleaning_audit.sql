SELECT 'users' AS table_name, reason, count(*) AS n_rows FROM u_classified WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'cards', reason, count(*) FROM c_classified WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'transactions', reason, count(*) FROM tx_classified WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'fraud_labels', reason, count(*) FROM label_classified
          WHERE reason IS NOT NULL AND reason <> 'superseded_in_document' GROUP BY reason
UNION ALL SELECT 'merchants', reason, count(*) FROM code_classified
          WHERE reason IS NOT NULL AND reason <> 'superseded' GROUP BY reason
