SELECT card_number, count(*) AS n_rows FROM card_accounts
WHERE card_number IS NOT NULL GROUP BY card_number HAVING count(*) > 1
