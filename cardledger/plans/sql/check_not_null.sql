SELECT 'cards' AS table_name, 'card_number' AS column_name, id AS row_id, count(*) AS n_rows
FROM card_accounts WHERE card_number IS NULL GROUP BY id
UNION ALL
SELECT 'transactions', 'date', id, count(*) FROM card_txns WHERE date IS NULL GROUP BY id
