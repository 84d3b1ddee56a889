SELECT id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip, mcc
FROM card_txns
WHERE id IS NULL OR date IS NULL OR client_id IS NULL OR card_id IS NULL OR amount IS NULL OR use_chip IS NULL
   OR merchant_id IS NULL OR merchant_city IS NULL OR merchant_state IS NULL OR zip IS NULL OR mcc IS NULL
