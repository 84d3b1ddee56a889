SELECT * FROM clean_transactions WHERE card_id = 4999
