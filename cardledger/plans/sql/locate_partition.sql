SELECT CASE WHEN partition_year >= 2020 THEN 'transactions_future'
            ELSE 'transactions_' || lpad(CAST(partition_year AS VARCHAR), 4, '0') END AS partition_name,
       transaction_id, transaction_date, client_id, card_id, amount, use_chip, merchant_id, merchant_city,
       merchant_state, zip, mcc
FROM clean_transactions WHERE transaction_id = 7000123
