SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS key, count(*) AS n_rows FROM card_users
GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'cards', CAST(id AS VARCHAR), count(*) FROM card_accounts GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'transactions', CAST(id AS VARCHAR), count(*) FROM card_txns GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'merchants', code, count(*) FROM code_entries GROUP BY code HAVING code IS NULL OR count(*) > 1
