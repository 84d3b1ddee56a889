SELECT 'users' AS table_name, sum(n_copies) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded,
       sum(n_copies - 1) AS rows_repeated, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM u_classified
UNION ALL
SELECT 'cards', sum(n_copies), count(*) FILTER (WHERE reason IS NULL), sum(n_copies - 1),
       count(*) FILTER (WHERE reason IS NOT NULL) FROM c_classified
UNION ALL
SELECT 'transactions', sum(n_copies), count(*) FILTER (WHERE reason IS NULL), sum(n_copies - 1),
       count(*) FILTER (WHERE reason IS NOT NULL) FROM tx_classified
UNION ALL
SELECT 'fraud_labels', count(*), count(*) FILTER (WHERE reason IS NULL),
       count(*) FILTER (WHERE reason IN ('superseded_in_document', 'repeated_key')),
       count(*) FILTER (WHERE reason = 'bad_key') FROM label_classified
UNION ALL
SELECT 'merchants', count(*), count(*) FILTER (WHERE reason IS NULL),
       count(*) FILTER (WHERE reason = 'superseded'), count(*) FILTER (WHERE reason = 'bad_key') FROM code_classified
